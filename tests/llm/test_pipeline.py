"""Test the pipeline end to end on a synthetic corpus with injected low-quality documents and duplicates."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from lendgauge.llm.corpus import BROADCAST_BYTES_KEY
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text

pytestmark = pytest.mark.background

FOOTER = "subscribe to the newsletter of this site"


def run_pipeline_on_rows(spark, base_dir, rows, labels):
    documents = corpus(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    documents.write.parquet(f"{base_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{base_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    stages = [
        spark.read.parquet(f"{base_dir}/out/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == documents.dtypes for stage in stages[:-1])
    return [stage.collect() for stage in stages]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_stage_produces_expected_output(spark, tmp_path, broadcasts):
    if not broadcasts:
        spark = spark.newSession()
        for config_key in (BROADCAST_BYTES_KEY, "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.set(config_key, "-1")
    clean = {doc_id: generate_text(doc_id, 400) for doc_id in range(80)}
    rows = [
        (doc_id, f"{text}\n{FOOTER}{doc_id}", "en", "ab"[doc_id % 2])
        for doc_id, text in clean.items()
    ]
    rows += [(100, clean[1]), (101, clean[2].replace(" ", "  "))]
    rows += [
        (doc_id, generate_text(doc_id, 400).replace(" ", "$$$ "))
        for doc_id in range(200, 230)
    ]
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id, *_ in rows]
    selected, line_deduped, deduped, mixed, packed = run_pipeline_on_rows(
        spark, tmp_path, rows + EDGE_CASE_ROWS, labels
    )

    def index_generated_rows(stage):
        return {row.doc_id: row for row in stage if row.doc_id in range(1000)}

    assert set(index_generated_rows(selected)) == {*clean, 100, 101}
    assert set(index_generated_rows(line_deduped)) == {*clean, 101}
    assert {
        key: row.text for key, row in index_generated_rows(deduped).items()
    } == clean | {0: rows[0][1]}
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sum(row.n_chars for row in mixed) == pytest.approx(
        1.5 * sum(row.n_chars for row in deduped), rel=0.02
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )

    ids = dict(
        spark.read.parquet(f"{tmp_path}/out/corpus/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    assert sum(map(len, ids.values())) == 4 * sum(row.length for row in packed)
    assert all(
        zlib.crc32(ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        == row.ids_crc32
        for row in packed
    )


def test_drops_near_duplicate_fragments_and_resumes_interrupted_run(spark, tmp_path):
    lines = [generate_text(seed, 30) for seed in range(200)]
    near_duplicates = [
        "\n".join([*lines[:n], f"{lines[n]} afterthought", *lines[n + 1 :]])
        for n in range(20)
    ]
    rows = [
        *enumerate(["\n".join(lines), *near_duplicates]),
        (99, generate_text(999, 100_000)),
    ]
    _, line_deduped, deduped, _, packed = run_pipeline_on_rows(
        spark, tmp_path, rows, []
    )
    assert (len(line_deduped), sorted(row.doc_id for row in deduped)) == (22, [0, 99])

    # Simulate a run that was killed during the packing stage.
    (tmp_path / "out/corpus/best_fit_packing/_SUCCESS").unlink()
    before = set(tmp_path.rglob("part-*"))
    resumed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert {file.parent.name for file in set(tmp_path.rglob("part-*")) - before} == {
        "best_fit_packing",
        "sequences",
    }
    assert resumed.count() == len(packed)


def test_empty_tables(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [], []) == [[]] * 5
