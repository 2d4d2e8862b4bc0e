"""Tests for streaming jobs, covering incremental, out-of-order input and crash recovery."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termatlas.queries import leaderboard, streams, warehouse
from termatlas.schemas import OBSERVATIONS
from termatlas.sources import extracts, files
from termatlas.sources.documents import watch_files
from termatlas.sources.inputs import Inputs
from termatlas.streaming import aggregates, ingest
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    make_observation,
    sql,
)

JOBS = [
    (ingest.WideTable, ["region_aliases", "term_groups"], warehouse.WIDE_TABLE_SQL),
    (ingest.DistinctFacts, [], warehouse.DISTINCT_FACTS_SQL),
    (ingest.LatestCharts, [], streams.LATEST_CHARTS_SQL),
    (aggregates.Leaderboard, [], leaderboard.COUNTRY_LEADERBOARD_SQL),
    (aggregates.WeeklyReach, ["term_groups"], streams.WEEKLY_REACH_SQL),
    (aggregates.BestRanks, [], streams.BEST_COUNTRY_RANKS_SQL),
    (
        aggregates.QualityMonitor,
        ["country_reference"],
        streams.QUALITY_ISSUES_BY_REFRESH_DATE_SQL,
    ),
]


def crash_before_checkpoint_commit(job, stream):
    """Fail the job after a batch is written but before it is committed to the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("kind", "lookups", "statement"), JOBS, ids=[spec[0].__name__ for spec in JOBS]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, kind, lookups, statement
):
    rows = sql(awkward_data, "FROM observations")
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / "observations.parquet"
    input_dir.mkdir()

    def prepare_run(chunk_index):
        pq.write_table(
            create_arrow_table(rows[chunk_index::3], OBSERVATIONS),
            input_dir / f"{chunk_index}.parquet",
        )
        lookup_dfs = [Inputs(spark, awkward_data)[name] for name in lookups]
        job = kind(spark, str(tmp_path / "job"), *lookup_dfs)
        return job, Inputs(spark, str(tmp_path)).stream("observations")

    kind.catch_up(*prepare_run(0))
    crash_before_checkpoint_commit(*prepare_run(1))
    assert_same_rows(kind.catch_up(*prepare_run(2)), sql(awkward_data, statement))


def test_watched_files_are_ingested_exactly_once(spark, awkward_data, tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    csv_files = sql(awkward_data, "FROM csv_files")

    def prepare_run(incoming_files, age_in_days=0):
        for file in incoming_files:
            path = input_dir / file["file_name"]
            path.write_bytes(file["content"].encode())
            os.utime(path, (0, path.stat().st_mtime - age_in_days * 86_400))
        aliases_df = Inputs(spark, awkward_data)["region_aliases"]
        job = ingest.CsvIngest(spark, str(tmp_path / "job"), aliases_df)
        return job, watch_files(spark, str(input_dir), files_per_batch=3)

    crash_before_checkpoint_commit(*prepare_run(csv_files[:4]))
    job, stream = prepare_run(csv_files[2:], age_in_days=30)
    assert_same_rows(
        job.catch_up(stream), streams.stream_csv_ingest(spark, awkward_data)
    )
    assert job.quarantine.read().collect() == [("ragged.csv", "1,2,too,long,by,one,")]


def test_large_input_file_is_split_across_tasks(
    spark, empty_data, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "large [1].csv").write_text(
        "term,rank\n" + '"a\nb",1\n' * 5000
    )
    original_parse_lines = extracts.parse_lines
    block_counts = []

    def spy_parse_lines(lines):
        block_counts.append(lines.select("line_order.block").distinct().count())
        return original_parse_lines(lines)

    monkeypatch.setattr(extracts, "parse_lines", spy_parse_lines)
    aliases_df = Inputs(spark, empty_data)["region_aliases"]
    job = ingest.CsvIngest(spark, str(tmp_path / "job"), aliases_df, multi_line=True)
    ingested_df = job.catch_up(watch_files(spark, str(tmp_path / "incoming")))
    assert_same_rows(ingested_df.groupBy("term", "rank").count(), [("a\nb", 1, 5000)])
    assert block_counts[0] >= 4


def test_long_run_cleans_up_scratch_files_and_keeps_listing_cost_constant(
    spark, tmp_path, monkeypatch
):
    original_glob, listed_path_counts = files.glob, []

    def spy_glob(*args):
        matches = original_glob(*args)
        listed_path_counts[-1] += len(matches)
        return matches

    monkeypatch.setattr(files, "glob", spy_glob)
    job = aggregates.Leaderboard(spark, str(tmp_path))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_paths = set(Path(checkpoint_dir).glob("*/*"))
    for batch_id in range(30):
        listed_path_counts.append(0)
        job.take_batch(
            create_df(
                spark, [make_observation(translate="old" if batch_id < 15 else "new")]
            ),
            batch_id,
        )
    assert len(set(listed_path_counts[1:])) == 1
    assert set(Path(checkpoint_dir).glob("*/*")) == initial_paths
    assert job.result().collect() == [("Arland", "new, old", 15, 1)]
