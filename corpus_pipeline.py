"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. All stages except the
last preserve extra columns, regardless of their names.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgauge.llm.importance import select_by_importance
from lendgauge.llm.line_dedup import filter_duplicate_lines
from lendgauge.llm.queries import (
    DOCUMENTS,
    good_labels,
    build_packing_manifest,
    build_training_mixture,
    training_sequences,
)
from lendgauge.llm.simhash import (
    drop_near_duplicates,
    drop_near_duplicates_by_original_text,
)
from lendgauge.llm.texts import small_batches
from lendgauge.operators.frames import with_columns
from lendgauge.session import build_session
from lendgauge.sources.store import Store
from lendgauge.sources.tables import read_table, compute_table_fingerprint

SEQUENCES = "sequences"


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Texts that are null or have no words are dropped. Null ids count as unlabelled. Duplicate rows and ties at the
    cutoff are kept or dropped together.
    """
    return select_by_importance(docs, good_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left with no words.

    Each line is kept in the document with the lowest id (nulls last). Null texts are unchanged, and duplicate rows
    produce identical results.
    """
    return with_columns(filter_duplicate_lines(docs), n_chars="bigint(length(text))")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash on three-word shingles, Hamming distance at most 3).

    Line deduplication reduces near-duplicates to their differences, so documents are clustered by their original text
    first and then by their current text. The lowest id is kept (nulls last). Texts with no words form one cluster, and
    duplicate rows collapse to one.
    """
    simhash_options = {"shingle_words": 3, "max_distance": 3}
    deduplicated_df = drop_near_duplicates_by_original_text(
        docs, read_table(spark, sf_dir, DOCUMENTS), **simhash_options
    )
    return drop_near_duplicates(deduplicated_df, **simhash_options)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears twice with the same id.

    Null is treated as a regular source, null texts count as zero words, and duplicate rows are sampled together.
    """
    return build_training_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    Long texts are split into chunks, a null text yields only the end token, and duplicate rows are packed separately.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, write the `SEQUENCES` table, and return the packing manifest.

    Each stage's output is written as Parquet and read by the next. Given the same output directory and input files, an
    interrupted run resumes from its first incomplete step.
    """
    store = Store(spark, output_dir, "corpus")
    lineage = [
        compute_table_fingerprint(spark, sf_dir, table)
        for table in (DOCUMENTS, "labels")
    ]

    def run_step(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        marker = store.find_json(f"finished/{name}") or {}
        if marker.get("built_on") != lineage or not store.has(name):
            store.write_json(f"finished/{name}", {})
            store.write(name, compute())
            store.write_json(
                f"finished/{name}",
                marker := {"built_on": lineage, "run": uuid.uuid4().hex},
            )
        lineage.append(marker["run"])
        return store.read(name)

    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        last_input = docs
        docs = run_step(name, partial(stage, spark, docs, sf_dir))
    with small_batches(spark):
        run_step(SEQUENCES, partial(training_sequences, last_input, docs))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.output)
