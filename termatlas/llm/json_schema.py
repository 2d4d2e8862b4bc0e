"""JSON canonicalization and JSON Schema validation using built-in Spark functions.

Values and schemas are variant columns, so each row may have its own schema. The supported keywords
are `type`, `enum`, `const`, `minimum`, `maximum`, `minLength`, `maxLength`, `minItems`, `maxItems`,
`items`, `required`, `properties` and `additionalProperties`, at any depth. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from termatlas.llm.expressions import collect_flags, let

_NODES_SCHEMA = "array<struct<path: string, value: variant, schema: variant>>"
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# Matches a string literal, a number, or the text between them.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^-0-9"]++'
# Matches numbers that Spark parsed as doubles and serializes differently from decimals.
_DOUBLE = r"[0-9]E|\.0(?![0-9])"


def canonicalize_json(text: Column) -> Column:
    """Return the canonical form of a JSON string, or null if `parse_json_strict` returns null.

    Keys are sorted and optional whitespace is removed. Numbers have no trailing zeros, and no
    exponent unless they would exceed 38 digits, so `1e2`, `100.0` and `100` all become `100`.
    Input numbers with an exponent or more than 38 digits are rounded to double precision.
    """

    def normalize_numbers(serialized: Column) -> Column:
        tokens = transform(
            regexp_extract_all(serialized, lit(_TOKEN), 0), _expand_exponent
        )
        normalized = to_json(try_parse_json(array_join(tokens, "")))
        return when(serialized.rlike(_DOUBLE), normalized).otherwise(serialized)

    return let(to_json(parse_json_strict(text)), normalize_numbers)


def parse_json_strict(text: Column) -> Column:
    """Parse a JSON string, returning null if it is malformed or has duplicate keys.

    Spark's parser stops after the first value, so a sentinel is appended to detect trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(items: Column) -> Column:
        is_valid = (size(items) == 2) & (
            to_json(get(items, 1)) == sentinel.cast("string")
        )
        return when(is_valid, get(items, 0))

    return let(wrapped.try_cast(_ARRAY), unwrap)


def find_schema_violations(
    value: Column, schema: Column, exempt_pattern: str
) -> Column:
    """Validate `value` against `schema` and return a sorted array of `path: keyword` violations.

    Values whose JSON text matches `exempt_pattern` are treated as placeholders and skipped.
    The tree is traversed breadth-first, up to the schema's maximum possible depth.
    """

    def make_state(nodes: Column, violations: Column) -> Column:
        return struct(
            nodes.cast(_NODES_SCHEMA).alias("nodes"), violations.alias("found")
        )

    def validate_level(acc: Column, _: Column) -> Column:
        def visit(nodes: Column) -> Column:
            violations = concat(
                acc["found"], flatten(transform(nodes, _node_violations))
            )
            return make_state(flatten(transform(nodes, _child_nodes)), violations)

        def should_validate(node: Column) -> Column:
            return isnotnull(node["schema"]) & ~to_json(node["value"]).rlike(
                exempt_pattern
            )

        return let(F.filter(acc["nodes"], should_validate), visit)

    object_count = regexp_count(to_json(schema), lit(r"\{"))
    levels = sequence(lit(0), coalesce(object_count, lit(0)))
    initial_state = make_state(
        array(_make_node(lit("$"), value, schema)), array().cast("array<string>")
    )
    return sort_array(aggregate(levels, initial_state, validate_level)["found"])


def _expand_exponent(token: Column) -> Column:
    """Expand scientific notation such as `-1.5E-7` to a plain decimal. Other tokens are unchanged."""
    digits = regexp_replace(token, r"^-|\.|0*E.*", "")
    point_pos = substring_index(token, "E", -1).try_cast("int") + 1
    padded = concat(repeat(lit("0"), 1 - point_pos), digits)
    fraction = overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, 0)
    unsigned = when(point_pos < F.length(digits), fraction).otherwise(
        rpad(digits, point_pos, "0")
    )
    signed = concat(regexp_extract(token, "^-?", 0), unsigned)
    return when(token.rlike("^[-0-9.]+E"), signed).otherwise(token)


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _node_violations(node: Column) -> Column:
    def validate(text: Column) -> Column:
        value = node["value"]
        first_char = substring(text, 1, 1)
        number = when(first_char.rlike("[-0-9]"), value.try_cast("double"))
        length = when(first_char == '"', F.length(value.try_cast("string")))
        item_count = when(first_char == "[", size(value.try_cast(_ARRAY)))
        json_type = (
            when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == '"', "string")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        # JSON text of either a single type name or a list of type names.
        allowed_types = to_json(_get_keyword(node, "type"))
        is_integer = coalesce(number % 1 == 0, lit(False))
        failed_keywords = collect_flags(
            not_allowed=to_json(node["schema"]) == "false",
            type=~(
                allowed_types.contains(json_type)
                | is_integer & allowed_types.contains("integer")
            ),
            enum=~exists(
                _get_keyword(node, "enum", _ARRAY), lambda x: to_json(x) == text
            ),
            const=to_json(_get_keyword(node, "const")) != text,
            minimum=number < _get_keyword(node, "minimum", "double"),
            maximum=number > _get_keyword(node, "maximum", "double"),
            minLength=length < _get_keyword(node, "minLength", "int"),
            maxLength=length > _get_keyword(node, "maxLength", "int"),
            minItems=item_count < _get_keyword(node, "minItems", "int"),
            maxItems=item_count > _get_keyword(node, "maxItems", "int"),
        )
        keys = map_keys(value.try_cast(_OBJECT))
        missing_keys = array_except(
            _get_keyword(node, "required", "array<string>"), keys
        )
        return _concat_arrays(
            transform(
                failed_keywords, lambda keyword: concat_ws(": ", node["path"], keyword)
            ),
            transform(
                missing_keys,
                lambda key: format_string("%s.%s: required", node["path"], key),
            ),
        )

    return let(to_json(node["value"]), validate)


def _child_nodes(node: Column) -> Column:
    def make_property_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword(node, "properties", _OBJECT), entry["key"]
        )
        schema = coalesce(property_schema, _get_keyword(node, "additionalProperties"))
        return _make_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            format_string("%s[%d]", node["path"], index),
            value,
            _get_keyword(node, "items"),
        )

    return _concat_arrays(
        transform(map_entries(node["value"].try_cast(_OBJECT)), make_property_node),
        transform(node["value"].try_cast(_ARRAY), make_item_node),
    )


def _concat_arrays(*arrays: Column) -> Column:
    return flatten(array_compact(array(*arrays)))
