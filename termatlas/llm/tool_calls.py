"""Chat formatting for conversations with tool calls, using only built-in Spark functions.

`messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` (an array of `id`, `name` and
`arguments` structs) and `tool_call_id` (the call that a `tool` turn responds to). `tools` has each
tool's `name` and the JSON Schema of its `parameters`. An argument of the form {"$ref": id}
references the result of another call, creating a dependency on that call.

A call can only reference calls from the same or an earlier turn. Turns are therefore already in
topological order, and only the calls within a turn, which share one row, need sorting. No step
groups a whole conversation, so even very long conversations are distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from termatlas.llm.expressions import collect_flags, let
from termatlas.llm.json_schema import canonicalize_json, find_schema_violations
from termatlas.operators.joins import join_on, lookup_join
from termatlas.scratch import materialize

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS_SCHEMA = "name string, parameters string"
ROLES = ("system", "user", "assistant")

_CALL_KEYS = ["conv_id", "call_id"]
_REFERENCE = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its canonical JSON `message` and `errors`.

    Sort by (`turn`, `step`, `source_turn`) to reconstruct a conversation. A turn's text is step 0.
    Its calls follow in dependency order, with ties in input order. Each call is directly followed
    by its result, regardless of the result's `source_turn`. JSON follows the `canonicalize_json`
    format, with null wrapper fields omitted. Unparsable arguments are kept as a string.

    Invalid rows are kept, with their validation failures listed in `errors`:

    * text: `unknown_role` (including a null role);
    * call: `missing_id`, `duplicate_id`, `unanswered`, `unknown_tool`, `malformed_arguments`,
      `circular_reference` (in or downstream of a cycle; sorted last), `unresolved_reference`
      (target is missing or in a later turn), and `path: keyword` for each schema violation;
    * result: `orphan_result` (stays in its own turn), `duplicate_result`, `early_result`.

    Calls that share an ID are all flagged, and results link to the first. Duplicate rows are kept.
    Joins on `conv_id` and `turn` are null-safe, but a null call ID never matches. Duplicate tools
    use the lexicographically smallest schema, and a tool without a parsable schema accepts any
    arguments. Extra columns are ignored, and empty input gives no rows.
    """
    is_result = col("role").eqNullSafe("tool")
    calls = materialize(_ordered_calls(messages))
    results = messages.filter(is_result).select(
        "conv_id", col("tool_call_id").alias("call_id"), "turn", "text"
    )
    call_lookup = materialize(_build_call_lookup(calls, results)).hint("shuffle_hash")
    return (
        _text_rows(messages.filter(~is_result))
        .unionByName(_call_rows(calls, call_lookup, tools))
        .unionByName(_result_rows(results, call_lookup))
    )


def _ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its canonical `arguments`, `references` and `step`."""

    def parse_call(call: Column, index: Column) -> Column:
        def build_call_struct(arguments: Column) -> Column:
            quoted_ids = regexp_extract_all(
                coalesce(arguments, lit("")), lit(_REFERENCE)
            )
            references = transform(
                quoted_ids, lambda text: try_parse_json(text).cast("string")
            )
            return struct(
                index.alias("listed"),
                call["id"].alias("call_id"),
                call["name"].alias("name"),
                coalesce(arguments, call["arguments"]).alias("arguments"),
                isnull(arguments).alias("malformed"),
                array_distinct(references).alias("references"),
            )

        return let(canonicalize_json(call["arguments"]), build_call_struct)

    sorted_calls = let(transform("tool_calls", parse_call), _sort_topologically)
    return messages.select("conv_id", "turn", posexplode(sorted_calls)).select(
        "conv_id",
        "turn",
        (2 * col("pos") + 1).alias("step"),
        "col.circular",
        "col.call.*",
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort calls with Kahn's algorithm. Each pass emits the calls with no pending dependencies."""

    def make_state(emitted: Column, pending: Column, is_stalled: Column) -> Column:
        return struct(
            emitted.alias("placed"), pending.alias("waiting"), is_stalled.alias("stuck")
        )

    def emit_ready_calls(acc: Column, _: Column) -> Column:
        def find_ready_calls(pending_ids: Column) -> Column:
            def is_ready(index: Column) -> Column:
                return ~coalesce(
                    arrays_overlap(calls[index]["references"], pending_ids), lit(False)
                )

            return F.filter(acc["waiting"], is_ready)

        def update_state(ready: Column) -> Column:
            pending = array_except(acc["waiting"], ready)
            return make_state(concat(acc["placed"], ready), pending, size(ready) == 0)

        pending_ids = transform(acc["waiting"], lambda index: calls[index]["call_id"])
        return when(acc["stuck"], acc).otherwise(
            let(let(pending_ids, find_ready_calls), update_state)
        )

    def finish(final_state: Column) -> Column:
        def make_entry(index: Column, position: Column) -> Column:
            is_circular = position >= size(final_state["placed"])
            return struct(calls[index].alias("call"), is_circular.alias("circular"))

        return transform(
            concat(final_state["placed"], final_state["waiting"]), make_entry
        )

    initial_state = make_state(array().cast("array<int>"), calls["listed"], lit(False))
    return aggregate(calls["listed"], initial_state, emit_ready_calls, finish)


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate to one row per (`conv_id`, `call_id`), so duplicate IDs cannot fan out joins."""
    call_positions = calls.select(*_CALL_KEYS, struct("turn", "step").alias("place"))
    occurrences = call_positions.unionByName(
        results.select(*_CALL_KEYS), allowMissingColumns=True
    )
    return (
        occurrences.filter(isnotnull("call_id"))
        .groupBy(*_CALL_KEYS)
        .agg(
            F.min("place").alias("first_call"),
            count("place").alias("n_calls"),
            count_if(isnull("place")).alias("n_results"),
        )
    )


def _text_rows(messages: DataFrame) -> DataFrame:
    has_only_calls = (size("tool_calls") > 0) & (coalesce("text", lit("")) == "")
    texts = messages.filter(~has_only_calls.eqNullSafe(True))
    message = struct(coalesce("text", lit("")).alias("content"), "role")
    errors = collect_flags(unknown_role=~col("role").isin(*ROLES).eqNullSafe(True))
    return _select_output_rows(
        texts, "text", col("turn"), lit(0), lit(None), message, errors
    )


def _call_rows(calls: DataFrame, call_lookup: DataFrame, tools: DataFrame) -> DataFrame:
    position_keys = ["conv_id", "turn", "step", "call_id"]
    dependencies = calls.select(*position_keys, explode("references").alias("needed"))
    targets = call_lookup.select(
        "conv_id", col("call_id").alias("needed"), "first_call"
    )
    unresolved = (
        join_on(dependencies, targets, ["conv_id", "needed"], "left")
        .filter(isnull("first_call") | (col("first_call.turn") > col("turn")))
        .select(*position_keys, lit(True).alias("unresolved"))
        .distinct()
    )
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    schemas = schemas.withColumn("parameters", canonicalize_json(col("parameters")))
    joined = (
        lookup_join(calls, schemas.withColumn("known", lit(True)), ["name"])
        .transform(join_on, call_lookup, _CALL_KEYS, "left")
        .transform(join_on, unresolved, position_keys, "left")
    )

    parsed_args = try_parse_json(when(~col("malformed"), col("arguments")))
    arguments = coalesce(parsed_args, col("arguments").cast("variant"))
    call = struct(arguments.alias("arguments"), col("call_id").alias("id"), "name")
    message = struct(lit("assistant").alias("role"), call.alias("tool_call"))
    errors = collect_flags(
        missing_id=isnull("call_id"),
        duplicate_id=col("n_calls") > 1,
        unanswered=coalesce("n_results", lit(0)) == 0,
        unknown_tool=isnull("known"),
        malformed_arguments=col("malformed"),
        circular_reference=col("circular"),
        unresolved_reference=col("unresolved"),
    )
    errors = concat(
        errors,
        find_schema_violations(
            parsed_args, try_parse_json("parameters"), f"^{_REFERENCE}$"
        ),
    )
    return _select_output_rows(
        joined, "call", col("turn"), col("step"), col("call_id"), message, errors
    )


def _result_rows(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    is_orphan = isnull("first_call")
    turn = when(is_orphan, col("turn")).otherwise(col("first_call.turn"))
    step = coalesce(col("first_call.step") + 1, lit(0))
    message = struct(
        coalesce("text", lit("")).alias("content"),
        lit("tool").alias("role"),
        col("call_id").alias("tool_call_id"),
    )
    errors = collect_flags(
        orphan_result=is_orphan,
        duplicate_result=col("n_results") > 1,
        early_result=col("turn") < col("first_call.turn"),
    )
    joined = join_on(results, call_lookup, _CALL_KEYS, "left")
    return _select_output_rows(
        joined, "result", turn, step, col("call_id"), message, errors
    )


def _select_output_rows(
    df: DataFrame,
    kind: str,
    turn: Column,
    step: Column,
    call_id: Column,
    message: Column,
    errors: Column,
) -> DataFrame:
    return df.select(
        "conv_id",
        turn.alias("turn"),
        step.alias("step"),
        col("turn").alias("source_turn"),
        lit(kind).alias("kind"),
        call_id.cast("string").alias("call_id"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        errors.alias("errors"),
    )
