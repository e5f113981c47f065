"""Queries that run each operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.llm.chat_format import render_perspectives
from lendgauge.llm.corpus import build_lookup
from lendgauge.llm.id_lists import sha256_of_ids
from lendgauge.llm.importance import resample_by_importance
from lendgauge.llm.jaccard_join import cluster_by_jaccard
from lendgauge.llm.language_id import identify_languages, fit_language_filters
from lendgauge.llm.line_dedup import remove_duplicate_lines
from lendgauge.llm.lm_scoring import score_texts
from lendgauge.llm.mixing import Mixture, cyclic_weights
from lendgauge.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from lendgauge.llm.prefix_trie import build_prefix_trie
from lendgauge.llm.quality_rules import apply_quality_rules
from lendgauge.llm.simhash import find_near_duplicate_groups
from lendgauge.llm.vector_search import find_nearest_vectors, quantise
from lendgauge.operators.frames import with_columns, select_columns
from lendgauge.operators.joins import salted_join
from lendgauge.sources.tables import read_table

DOCUMENTS = "documents"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
QUERY_STRIDE = 20


def _is_held_out(n_folds: int) -> str:
    """Return a SQL predicate that selects the held-out fold. Documents with a null id are never held out."""
    return f"crc32(string(doc_id)) % {n_folds} <=> 2"


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, good), where good means labelled high quality and not labelled toxic."""
    return select_columns(
        read_table(spark, data_dir, "labels"),
        "doc_id",
        good="quality = 1 AND NOT toxic <=> 1",
    )


def build_training_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture targeting 1.5 times the corpus word count, with at most two copies of each document."""
    return Mixture(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_VOLUME, max_copies=2
    )


def _pieces_with_checksums(documents: DataFrame) -> DataFrame:
    return with_columns(tokenize_and_split(documents), ids_crc32="crc32(ids)")


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids."""
    return pack_pieces(_pieces_with_checksums(documents).drop("ids"))


def training_sequences(documents: DataFrame, manifest: DataFrame) -> DataFrame:
    """Assemble token id sequences from the documents and their stored `build_packing_manifest` output."""
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    distinct_pieces = (
        _pieces_with_checksums(documents)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    return assemble_sequences(
        salted_join(manifest, distinct_pieces, join_keys, ["sequence_id"])
    )


def build_trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the `build_prefix_trie` nodes, each with a checksum of the ids of the conversations that end there."""
    nodes, endings = build_prefix_trie(turns, conv_ids)
    node_key = ["conv_id", "depth"]
    shared_endings = build_lookup(
        nodes.filter("n_ends > 1").select(*node_key), node_key
    ).join_split(endings, ["member"], "semi")
    with_checksums = build_lookup(
        sha256_of_ids(shared_endings, node_key, "member"), node_key
    ).join_even(nodes, "left")
    report_columns = (
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return select_columns(
        with_checksums,
        *node_key,
        *report_columns,
        ends_sha256="coalesce(sha256, sha2(coalesce(string(first_end), ''), 256))",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within three edits of an earlier line."""
    deduplicated = remove_duplicate_lines(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    return with_columns(deduplicated, n_removed="size(removed_lines)")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on three of four folds."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(f"NOT {_is_held_out(4)}"))
    )
    return with_columns(predictions, held_out=_is_held_out(4)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    results = apply_quality_rules(read_table(spark, data_dir, DOCUMENTS))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on six of seven folds."""
    return score_texts(read_table(spark, data_dir, DOCUMENTS), _is_held_out(7))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 1,024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, DOCUMENTS))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    allocation = with_columns(
        build_training_mixture(read_table(spark, data_dir, DOCUMENTS)).allocation(),
        taken="copies * size",
    )
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the documents labelled good, and whether it is sampled."""
    return resample_by_importance(
        read_table(spark, data_dir, DOCUMENTS), good_labels(spark, data_dir)
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return find_nearest_vectors(vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), vectors)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their four-word shingle sets, with a threshold of 0.85."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, DOCUMENTS), shingle_words=4, min_percent=85
    )
