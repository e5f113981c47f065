"""Test that streams match their SQL definitions regardless of arrival order and after a mid-batch failure."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from lendgauge.catalog import discover_commands
from lendgauge.schema import SCORE
from lendgauge.sources.store import Store
from lendgauge.streaming.book import get_review_queue
from tests.support import (
    assert_matches_sql_definition,
    connect_duckdb,
    undo_last_commits,
)

# Stream name -> (baseline split required at startup, SQL fragment selecting the expected quarantined rows).
STREAMS = {
    "stream_matured_performance": (None, None),
    "stream_score_drift": (
        "test",
        f"model_scores WHERE model_name IS NULL OR scored_at IS NULL OR ({SCORE} BETWEEN 0 AND 1) IS NOT TRUE",
    ),
    "stream_refresh_checks": ("train", None),
    "stream_review_queue": (
        None,
        "loan_book WHERE user_id IS NULL OR record_sequence IS NULL",
    ),
    "stream_portfolio_kpis": (None, "loan_book WHERE reported_at IS NULL"),
}


def deliver_part(source_dir, input_dir, part_id, baseline_split, parts=3):
    """Randomly split each table into `parts` parts and write part `part_id` to the stream's input directory."""
    for table_name in ("loan_book", "model_scores", "outcome_updates"):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        row_part_ids = np.random.default_rng(0).integers(parts, size=len(table))
        if baseline_split and "split" in table.column_names:
            row_part_ids[table["split"].to_numpy() == baseline_split] = 0
        (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.filter(row_part_ids == part_id),
            input_dir / f"{table_name}.parquet/part-{part_id}.parquet",
        )


@pytest.mark.background
@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dir, tmp_path, name
):
    (baseline_split, quarantine_sql), run_stream = (
        STREAMS[name],
        discover_commands()[name],
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    deliver_part(data_dir, input_dir, 0, baseline_split)
    deliver_part(data_dir, input_dir, 1, baseline_split)
    shutil.copyfile(f"{data_dir}/tree_nodes.parquet", input_dir / "tree_nodes.parquet")
    run_stream(spark, str(input_dir), str(output_dir), files_per_batch=1)
    undo_last_commits(output_dir)

    deliver_part(data_dir, input_dir, 2, baseline_split)
    assert_matches_sql_definition(
        run_stream(spark, str(input_dir), str(output_dir)), data_dir, name
    )
    if quarantine_sql:
        (quarantine_dir,) = output_dir.glob("*/quarantine")
        assert spark.read.parquet(str(quarantine_dir)).count() == len(
            connect_duckdb(data_dir).sql(f"FROM {quarantine_sql}")
        )


@pytest.mark.parametrize(
    "name", ["stream_refresh_checks", "stream_matured_performance"]
)
def test_files_read_per_batch_do_not_grow_with_history(
    spark, small_dir, tmp_path, monkeypatch, name
):
    file_counts = []
    original_read = DataFrameReader.parquet

    def read_and_count_files(reader, *paths):
        df = original_read(reader, *paths)
        if any(path.startswith(str(tmp_path)) for path in paths):
            file_counts.append(len(df.inputFiles()))
        return df

    def run_and_count_files(part_ids):
        for part_id in part_ids:
            deliver_part(
                small_dir, tmp_path / "inbox", part_id, STREAMS[name][0], parts=20
            )
        file_counts.clear()
        result_df = discover_commands()[name](
            spark, str(tmp_path / "inbox"), str(tmp_path / "output"), files_per_batch=1
        )
        return sum(file_counts), result_df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_files)
    (early_reads, _), (late_reads, result_df) = run_and_count_files(
        range(10)
    ), run_and_count_files(range(10, 20))
    assert len(list(tmp_path.glob("output/*/progress/results/commits/[0-9]*"))) >= 20
    # If every batch rescanned the full history, the last ten would read three times as many files as the first ten.
    assert 0 < late_reads <= 1.25 * early_reads
    assert_matches_sql_definition(result_df, small_dir, name)


@pytest.mark.background
def test_review_queue_is_published_on_every_batch(spark, small_dir, tmp_path):
    for part_id in range(3):
        deliver_part(small_dir, tmp_path / "inbox", part_id, None)
    shutil.copyfile(
        f"{small_dir}/tree_nodes.parquet", tmp_path / "inbox/tree_nodes.parquet"
    )
    discover_commands()["stream_review_queue"](
        spark, str(tmp_path / "inbox"), str(tmp_path), files_per_batch=1
    )
    store = Store(spark, tmp_path, "review_queue_stream")
    assert get_review_queue(store).manifest().version == 3
    assert_matches_sql_definition(
        get_review_queue(store).read(), small_dir, "stream_review_queue"
    )
