"""Check salted joins on skewed keys against unsalted joins."""

from collections import Counter

import pytest

from lendgauge.operators.joins import salted_join

pytestmark = pytest.mark.background

ROWS = 6000


def make_skewed_join_inputs(spark, hot_key, rows=ROWS):
    """Build inputs where a third of the rows share a key, with auto-broadcast and AQE off to preserve the skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    lookup_df = session.range(0, 1000, 2).selectExpr(
        "nullif(id, 2) AS key", "-id AS value"
    )
    return (
        session.range(rows).selectExpr(
            "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
        ),
        lookup_df,
    )


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", "0"), ("left", "1"), ("semi", "NULL"), ("anti", "1")]
)
def test_salted_join_balances_partitions_and_matches_unsalted_join(spark, how, hot_key):
    df, lookup_df = make_skewed_join_inputs(spark, hot_key)
    actual = (
        salted_join(df, lookup_df, ["key"], ["id"], how)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    expected = (
        df.join(lookup_df, df["key"].eqNullSafe(lookup_df["key"]), how)
        .drop(lookup_df["key"])
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    assert max(Counter(row.task for row in actual).values()) < ROWS / 8


def test_salted_join_handles_empty_input(spark):
    assert (
        salted_join(
            *make_skewed_join_inputs(spark, "0", rows=0), ["key"], ["id"], "left"
        ).collect()
        == []
    )
