"""Tests for atomic multi-table commits and keyed tables with incremental writes."""

import random

import pytest

from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.operators.frames import create_small_df
from lendgauge.sources.keyed_table import (
    MAX_LAYERS,
    TOMBSTONE_COLUMN,
    KeyedTable,
    find_compaction_start,
)
from lendgauge.sources.store import Store

pytestmark = pytest.mark.background

NOTES_SCHEMA = f"id bigint, note string, {TOMBSTONE_COLUMN} boolean"


def make_failing_df(spark):
    return spark.range(5).selectExpr("id", "string(raise_error('stopped')) AS note")


def test_commit_log_increments_versions_and_rejects_conflicting_writes(spark, tmp_path):
    commits = Store(spark, tmp_path, "job").commits
    assert commits.latest() is None
    for version in range(9):
        assert commits.latest_version() == version
        commits.append({"square": (version + 1) ** 2}, built_on=version)
    with pytest.raises(IntegrityError, match="Another writer"):
        commits.append({}, built_on=8)
    assert (commits.read(3), commits.latest()) == (
        {"square": 9, "version": 3},
        {"square": 81, "version": 9},
    )
    with pytest.raises(MissingInputError, match="no version 10"):
        commits.read(10)


def test_reader_sees_consistent_snapshot_across_tables(spark, tmp_path):
    store = Store(spark, tmp_path, "job")

    def count_rows(snapshot):
        return snapshot.read("loans").count(), snapshot.read("audit").count()

    with store.draft(run="first") as draft:
        draft.write_all(
            loans=lambda: spark.range(1),
            audit=lambda: spark.range(1),
            extra=lambda: spark.range(1),
        )
        assert store.current().find("loans") is None
    first_snapshot = store.current()
    with pytest.raises(
        Exception, match="Nothing was published"
    ), store.draft() as draft:
        draft.write("loans", spark.range(2))
        draft.write("audit", make_failing_df(spark))
    assert count_rows(store.current()) == (1, 1)

    with store.draft() as draft:
        draft.write("loans", spark.range(3))
        assert count_rows(store.current()) == (1, 1)
        draft.write("audit", spark.range(3))
    assert (
        count_rows(store.current()),
        count_rows(first_snapshot),
        count_rows(store.version(1)),
    ) == ((3, 3), (1, 1), (1, 1))
    assert store.current().find("extra") is None
    assert (store.commits.read(1)["outputs"], store.commits.read(1)["run"]) == (
        ["audit", "extra", "loans"],
        "first",
    )


def test_keyed_table_matches_reference_dict_at_every_version(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path, "job"), "notes", ["id"], most_layers=3)
    rng = random.Random(1)
    assert table.read() is None
    expected, history = {}, {}
    for step, batch_size in enumerate((40, 6, 5, 7, 4, 30, 25)):
        changes = [
            (key, f"step {step}", rng.random() < 0.3)
            for key in [None, *rng.sample(range(50), batch_size)]
        ]
        table.apply(
            create_small_df(spark, changes, NOTES_SCHEMA).coalesce(1), step=step
        )
        expected |= {
            key: None if is_deleted else note for key, note, is_deleted in changes
        }
        history[table.manifest().version] = {
            key: note for key, note in expected.items() if note
        }
        assert len(table.manifest().layers) <= 3 and table.manifest().notes == {
            "step": step
        }
    table.compact()
    assert [layer.rows for layer in table.manifest().layers] == [
        len(history[max(history)])
    ]
    for version, expected_rows in (history | {None: history[max(history)]}).items():
        assert sorted(map(repr, map(tuple, table.read(version).collect()))) == sorted(
            map(repr, expected_rows.items())
        )


def test_random_key_upsert_write_size_does_not_scale_with_table_size(spark, tmp_path):
    def get_stored_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    bytes_written = {}
    for table_size in (10_000, 400_000):
        table = KeyedTable(Store(spark, tmp_path, "job"), f"notes_{table_size}", ["id"])
        table.apply(spark.range(table_size).selectExpr("id", "md5(string(id)) AS note"))
        changes = [
            (key, "new")
            for key in random.Random(table_size).sample(range(table_size), 1000)
        ]
        bytes_before = get_stored_bytes()
        table.upsert(
            create_small_df(spark, changes, "id bigint, note string"),
            lambda _existing_df, updates_df: updates_df,
        )
        bytes_written[table_size] = get_stored_bytes() - bytes_before
        assert tuple(
            table.read().selectExpr("count(*)", "count_if(note = 'new')").first()
        ) == (table_size, 1000)
    assert (
        bytes_written[400_000] < 1.5 * bytes_written[10_000] < get_stored_bytes() / 100
    )


def test_upsert_writes_only_changed_rows_and_failed_write_leaves_table_intact(
    spark, tmp_path
):
    table = KeyedTable(Store(spark, tmp_path, "job"), "notes", ["id"])

    def upsert_and_get_layer_sizes(df):
        table.upsert(df, lambda _existing_df, updates_df: updates_df.dropna())
        return [layer.rows for layer in table.manifest().layers]

    notes_df = spark.range(200).selectExpr("id", "'old' AS note")
    changed_df = notes_df.selectExpr("id", "if(id = 7, 'new', note) AS note")
    assert [
        upsert_and_get_layer_sizes(df) for df in (notes_df, notes_df, changed_df)
    ] == [[200], [200], [200, 1]]
    with pytest.raises(Exception, match="stopped"):
        table.apply(make_failing_df(spark))
    assert dict(table.read().collect()) == dict.fromkeys(range(200), "old") | {7: "new"}
    upsert_and_get_layer_sizes(
        notes_df.selectExpr("id", "if(id = 9, note, NULL) AS note")
    )
    assert table.read().collect() == [(9, "old")]


def test_compaction_does_not_rewrite_large_base_layer_for_small_batches():
    layer_sizes, rows_rewritten = [10**9], 0
    for _ in range(2000):
        layer_sizes.append(100)
        if len(layer_sizes) > MAX_LAYERS:
            start_index = find_compaction_start(layer_sizes)
            layer_sizes[start_index:] = [sum(layer_sizes[start_index:])]
            rows_rewritten += layer_sizes[-1]
    assert layer_sizes[0] == 10**9 and rows_rewritten < 10 * 2000 * 100
