"""Tests for exact value counts computed in tasks of bounded size."""

from collections import Counter

import pyarrow as pa

from lendgauge.operators.profiling import (
    _merge_partial_counts,
    _compute_partial_counts,
    profile_columns,
    build_feature_catalog,
    build_feature_policy,
    classify_numeric_columns,
    value_counts,
)
from tests.support import index_by_key


def test_value_counts_stay_exact_when_split_across_tasks(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "elt(int(id % 3) + 1, 'é', '', NULL) AS word",
        "double(elt(int(id % 3) + 1, '-0.0', '0', 'NaN')) AS zero",
    )
    counts = (
        value_counts(df, df.columns, task_cells=200)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected = {("id", None, number, None): 1 for number in range(600)}
    expected |= {("word", word, None, None): 200 for word in ("é", "", None)}
    expected |= {("zero", None, None, 0.0): 400, ("zero", None, None, None): 200}
    assert (
        len(counts) == len(expected)
        and {row[:4]: row.copies for row in counts} == expected
    )
    assert max(Counter(row.task for row in counts).values()) <= 200


def test_numeric_classification_avoids_aggregation_in_scan_stage(spark, capsys):
    df = spark.range(0, 50, 1, 2).selectExpr(
        "id", "int(id % 2) AS flag", "id / 7 AS measure"
    )
    result_df = classify_numeric_columns(profile_columns(df, df.columns))
    result_df.explain()
    scan_stage = (
        capsys.readouterr().out.partition("Range (")[0].rpartition("Exchange")[2]
    )
    assert "Aggregate" not in scan_stage
    assert {
        name: (row.unique_values, row.inferred_type)
        for name, row in index_by_key(result_df, "column_name").items()
    } == {
        "id": (50, "likely_identifier"),
        "flag": (2, "binary_flag"),
        "measure": (50, "mathematical_numeric"),
    }


def test_map_task_limits_shuffle_rows_and_bytes():
    columns = {
        "id": list(range(10_000)),
        "word": ["é", "", None, "a\0b", "a"] * 2000,
        "gap": [None, 0.0] * 5000,
    }
    arrays = {
        field: [[value] for value in values]
        for field, values in zip(("whole", "text", "number"), columns.values())
    }
    partial_counts = list(_compute_partial_counts(7, [pa.record_batch(arrays)]))
    assert (
        sum(map(len, partial_counts)) <= 3 * 7
        and sum(batch.nbytes for batch in partial_counts) < 13 * 10_000
    )
    for counts, field in zip(
        _merge_partial_counts(list(columns), partial_counts * 2), arrays, strict=True
    ):
        expected = Counter(columns[counts["column_name"][0].as_py()] * 2)
        assert (
            len(counts) == len(expected)
            and {row[field]: row["copies"] for row in counts.to_pylist()} == expected
        )


def test_wide_table_is_passed_to_arrow_as_one_array_per_type(spark, capsys):
    dtypes = ("string", "int", "double") * 5
    df = spark.range(0, 40, 1, 1).selectExpr(
        *(f"{dtype}(id % {n}) AS c{n}" for n, dtype in enumerate(dtypes, 1))
    )
    profile_df = profile_columns(df, df.columns)
    profile_df.explain()
    assert (
        capsys.readouterr().out.rpartition("MapInArrow")[2].partition(")")[0].count("#")
        == 3
    )
    assert dict(profile_df.select("column_name", "unique_values").collect()) == {
        f"c{n}": n for n in range(1, 16)
    }


def test_feature_policy_and_catalog_share_a_single_scan(spark, capsys):
    df = spark.range(0, 90, 1, 2).selectExpr(
        "id % 13 / 4 AS amount", "nullif(string(id % 4), '0') AS home", "id"
    )
    features = ["amount", "home"]
    policy_df = build_feature_policy(df, df.columns)
    enriched_policy_df = build_feature_policy(df, df.columns, features)
    catalog_df = build_feature_catalog(df, features, enriched_policy_df)
    assert index_by_key(catalog_df, "feature") == index_by_key(
        build_feature_catalog(df, features, policy_df), "feature"
    )
    assert sorted(row[:-1] for row in enriched_policy_df.collect()) == sorted(
        policy_df.collect()
    )
    enriched_policy_df.explain()
    assert (
        capsys.readouterr().out.partition("Initial Plan")[0].count("Range (0, 90") == 1
    )
