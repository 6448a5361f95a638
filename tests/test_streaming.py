"""Streams give the same result regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from rostrum import jobs
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.plans.statements import load_job_sql
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.snapshots import iter_complete_snapshots
from rostrum.sources.tables import Tables, read_published, read_table
from rostrum.streaming.runner import TriggerConfig
from rostrum.streaming.sinks import HistoryTable
from tests.awkward_tables import CUT_OFF
from tests.support import assert_matches_sql, assert_same_rows

STREAMED_TABLES = (
    "entry_lines",
    "race_results",
    "qualifying",
    "raw_entries",
    "prediction_log",
)
ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)
NUM_PARTS = 3
BACKDATE_OFFSET = timedelta(days=120)


class FileStreamSimulator:
    """Simulate file streams by writing each streamed table as shuffled Parquet part files."""

    def __init__(self, spark, whole: str, folder: Path) -> None:
        self.spark = spark
        self.whole = whole
        self.folder = folder
        self.output = str(folder / "output")
        self.source = Tables(
            whole, {name: str(folder / name) for name in STREAMED_TABLES}
        )
        for name in STREAMED_TABLES:
            (folder / name).mkdir(parents=True)

    def deliver(self, *parts: int, age: timedelta = timedelta()) -> None:
        for name in STREAMED_TABLES:
            table = pq.read_table(f"{self.whole}/{name}.parquet")
            shuffled_indices = random.Random(name).sample(
                range(table.num_rows), table.num_rows
            )
            for part in parts:
                file = self.folder / name / f"{part}.parquet"
                pq.write_table(table.take(shuffled_indices[part::NUM_PARTS]), file)
                os.utime(file, (time.time(), time.time() - age.total_seconds()))

    def run(self, job):
        return job(self.spark, self.source, self.output, ONE_FILE_PER_BATCH)

    def lose_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the sink write."""
        commit = max(Path(self.output).glob("checkpoints/*/commits/[0-9]"))
        for file in commit.parent.glob(f"*{commit.name}*"):
            file.unlink()


@pytest.fixture
def feeds(spark, awkward, tmp_path) -> FileStreamSimulator:
    return FileStreamSimulator(spark, awkward, tmp_path)


@pytest.mark.parametrize(
    "job", [job for job in jobs.AREAS["streaming"] if load_job_sql(job)]
)
def test_shuffled_batches_match_sql_after_restart_replay_and_backdated_file(feeds, job):
    feeds.deliver(0, 1)
    feeds.run(job)
    feeds.lose_last_commit()
    feeds.deliver(2, age=BACKDATE_OFFSET)
    assert_matches_sql(feeds.run(job), job, feeds.whole)


@pytest.mark.parametrize("job", jobs.AREAS["streaming"])
def test_stream_starts_with_empty_source(spark, feeds, job):
    assert feeds.run(job).count() == 0
    assert not spark.streams.active


def test_counts_recover_from_failure_between_publish_and_upsert(
    spark, feeds, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped")

    feeds.deliver(0)
    feeds.run(jobs.stream_frequency_report)
    feeds.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "apply", raise_interrupted)
        feeds.run(jobs.stream_frequency_report)
    result_df = feeds.run(jobs.stream_frequency_report)
    assert_matches_sql(result_df, jobs.stream_frequency_report, feeds.whole)
    snapshots = iter_complete_snapshots(spark, f"{feeds.output}/category_counts")
    assert [snapshot.notes["batch"] for snapshot in snapshots] == [2, 1, 0]


def test_csv_ingest_writes_each_counted_line_exactly_once(spark, feeds):
    feeds.deliver(0, 1, 2)
    feeds.run(jobs.stream_csv_ingest)
    feeds.lose_last_commit()
    counts_df = feeds.run(jobs.stream_csv_ingest)
    for kind, table in [
        ("accepted", "accepted_lines"),
        ("rejected", "quarantined_lines"),
    ]:
        actual_df = (
            read_published(spark, f"{feeds.output}/{table}")
            .groupBy("file_name")
            .count()
        )
        expected_df = counts_df.selectExpr(
            "file_name", f"{kind}_lines AS count"
        ).filter("count > 0")
        assert_same_rows(actual_df, expected_df)


def test_each_version_is_scored_once_by_the_initial_model(spark, feeds, small):
    feeds.deliver(0)
    feeds.run(jobs.stream_score_entries)
    feeds.lose_last_commit()
    feeds.deliver(1, 2, age=BACKDATE_OFFSET)
    feeds.source = Tables(small, feeds.source.paths)
    streamed_df = feeds.run(jobs.stream_score_entries)

    version_keys = ["result_id", "published_at"]
    versions_df = (
        read_table(spark, feeds.whole, "raw_entries").select(version_keys).distinct()
    )
    assert_same_rows(streamed_df.select(version_keys), versions_df)
    batch_df = jobs.score_new_entries(spark, feeds.whole)
    assert_same_rows(streamed_df.join(batch_df, version_keys, "left_semi"), batch_df)


def test_stream_reads_csv_source(spark, small, tmp_path):
    source_dir = tmp_path / "results"
    source_dir.mkdir()
    duckdb.execute(
        f"COPY (FROM '{small}/race_results.parquet') TO '{source_dir}/first.csv' (HEADER)"
    )
    merged_df = jobs.stream_merge_results(
        spark, Tables(small, {"race_results": str(source_dir)})
    )
    assert_matches_sql(merged_df, jobs.stream_merge_results, small)


@pytest.mark.parametrize("later_field", ["plain", '"quoted"'])
def test_unclosed_quote_fails_csv_stream_instead_of_dropping_rows(
    spark, tmp_path, later_field
):
    # Synthetic lines; the fourth is intentionally malformed.
    lines = [f"{line_no},a.csv,{line_no},{later_field}" for line_no in range(1, 21)]
    lines[3] = '4,a.csv,4,"unclosed'
    header = "line_id,file_name,line_no,line_text"
    (tmp_path / "entry_lines.csv").write_text("\n".join([header, *lines]))
    output = str(tmp_path / "output")
    with pytest.raises(Exception, match="entry_lines.csv"):
        jobs.stream_csv_ingest(spark, str(tmp_path), output)
    counts_df = jobs.stream_csv_ingest(
        spark, Tables(str(tmp_path), csv_multi_line=False), output
    )
    assert counts_df.first().rejected_lines == 20


def test_interval_trigger_processes_new_files_until_stopped(spark, feeds):
    job = jobs.stream_missing_marker_monitor
    trigger = TriggerConfig(interval="1 second")
    staging = FileStreamSimulator(spark, feeds.whole, feeds.folder / "staging")
    staging.deliver(*range(NUM_PARTS))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, feeds.source, feeds.output, trigger)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for file in (staging.folder / "raw_entries").iterdir():
                    (feeds.folder / "raw_entries" / file.name).hardlink_to(file)
                    query.processAllAvailable()
                # A file listing already in progress may have missed the last file.
                query.processAllAvailable()
            finally:
                query.stop()
    assert_matches_sql(future.result(), job, feeds.whole)


def test_history_reads_are_pruned_to_weeks_in_batch(spark, tmp_path):
    schema = "id int, at timestamp"
    history = HistoryTable(spark, str(tmp_path), schema, "id", "at")
    for batch_id, weeks in enumerate([[0], [50], [100], [0, 100, 101]]):
        rows = [(week, CUT_OFF + timedelta(weeks=week)) for week in weeks]
        history.add(create_small_dataframe(spark, rows * 2, schema), batch_id)
    assert sorted(row.id for row in history.read().collect()) == [0, 50, 100, 101]
    files = history.read_weeks(history.weeks(3), before=3).inputFiles()
    assert {Path(name).parent.name for name in files} == {"v000001", "v000003"}
