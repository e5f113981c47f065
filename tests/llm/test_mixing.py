"""Test source targets against hand-computed values, and sampling against its inclusion probabilities."""

from collections import Counter

import pytest

from lendgauge.llm.corpus import SEED, VERSION_EXPR, seeded_uniform
from lendgauge.llm.mixing import Mixture, cyclic_weights
from lendgauge.llm.queries import source_mixing, build_training_mixture
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text, split_words

pytestmark = pytest.mark.background


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 3, 1, 2 and 3. Of 1,500 words, "B" is capped first, then the null source.
    sizes = {"B": 5, "a": 40, "é": 30, None: 25}
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", source)
        for source, count in sizes.items()
        for doc_id in range(count)
    ]
    actual = (
        build_training_mixture(corpus(spark, rows))
        .allocation()
        .toPandas()
        .fillna({"source": "null"})
    )
    targets = {"B": 100, "a": 300, "é": 600, "null": 500}
    assert actual.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert (actual["size"] * actual.copies).groupby(
        actual.source
    ).sum().to_dict() == targets


def test_query_meets_every_target_without_python_udfs(spark, data_dir):
    result = source_mixing(spark, data_dir)
    actual = result.toPandas().set_index("doc_id").sort_index()
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    assert actual["size"].tolist() == [len(split_words(row.text)) for row in documents]
    assert actual.groupby("source").target.max().sum() == pytest.approx(
        1.5 * actual["size"].sum()
    )
    for _, group in actual.groupby("source"):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
        assert group.copies.max() <= min(group.copies.min() + 1, 2) and set(
            group.source_size
        ) == {group["size"].sum()}
    assert not any(
        name in result._jdf.queryExecution().toString()
        for name in ("Python", "Arrow", "Pandas")
    )


def test_sampling_follows_unequal_inclusion_probabilities(spark):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source", "id % 2 AS liked"
    )
    mixture = Mixture(
        documents, cyclic_weights(documents, [1]), volume=1.4, preference="row.liked"
    )
    actual = mixture.allocation().toPandas()
    assert actual.copies.sum() == 28_000
    assert actual.groupby(actual.doc_id % 2).inclusion.mean().tolist() == pytest.approx(
        [0.28, 0.52]
    )
    assert actual.groupby(actual.doc_id % 2).copies.mean().tolist() == pytest.approx(
        [1.28, 1.52], abs=0.015
    )


def test_allocation_matches_reference_pareto_sampling(spark):
    documents = corpus(
        spark,
        [
            (n, generate_text(n, 5 + n * 37 % 400), "en", "ab"[n % 2])
            for n in range(300)
        ],
    )
    uniforms = dict(
        documents.selectExpr("doc_id", f"{VERSION_EXPR} AS version")
        .selectExpr("doc_id", seeded_uniform(SEED))
        .collect()
    )
    actual = (
        Mixture(documents, cyclic_weights(documents, [3, 1]), volume=1.1)
        .allocation()
        .collect()
    )

    def odds(probability):
        return probability / (1 - probability)

    for source in "ab":
        source_rows = [row for row in actual if row.source == source]
        base_copies, remaining = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            remaining
        )
        for row in sorted(
            source_rows,
            key=lambda row: odds(uniforms[row.doc_id]) / odds(row.inclusion),
        ):
            assert row.copies == base_copies + (row.size / 2 < remaining)
            remaining -= row.size


def test_edge_case_rows_are_replicated_as_allocated_regardless_of_partitioning(spark):
    documents = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (0, generate_text(0, 200_000)),
            *((n, generate_text(n, 9000)) for n in range(1, 40)),
        ],
    )
    allocation = build_training_mixture(documents).allocation().collect()
    mixed = build_training_mixture(documents.repartition(3)).documents()
    assert len(allocation) == documents.count() and mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )


def test_empty_table(spark):
    assert build_training_mixture(corpus(spark, [])).documents().collect() == []
