"""Exact top-k inner-product search over size-bounded blocks of queries and candidates."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import literal, over
from lendgauge.llm.branch_and_bound import BLOCK_DIMENSIONS, top_k_inner_products
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.ordering import top_k
from lendgauge.session import checkpoint

# Target number of vector components per block, so a task's query and candidate blocks take about 16 MB each.
BLOCK_COMPONENTS = 2**21


def quantise(embeddings_df: DataFrame, scale: float = 64) -> DataFrame:
    """Convert (vec_id, embedding) to (vec_id, vector), quantising each component x to floor(scale * x).

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by ID,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)"
    valid_df = embeddings_df.filter(f"vec_id IS NOT NULL AND {is_finite}")
    vector_expr = (
        f"transform(embedding, x -> floor({literal(float(scale))} * double(x)))"
    )
    return checkpoint(
        aggregate_by(
            select_columns(valid_df, vec_id="bigint(vec_id)", vector=vector_expr),
            ["vec_id"],
            vector="min(vector)",
        )
    )


def _choose_block_count(vectors_df: DataFrame) -> int:
    """Choose a block count that bounds the block size and gives every core a block pair."""
    count, width = aggregate_by(
        vectors_df,
        n="count(*)",
        width=f"greatest(max(size(vector)), {BLOCK_DIMENSIONS})",
    ).first()
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(count * width / BLOCK_COMPONENTS, math.sqrt(parallelism)))


def _search_cell(block_pair: pa.Table, k: int) -> pa.Table:
    lengths = pc.list_value_length(block_pair["vector"]).to_numpy()
    width = max(math.ceil(lengths.max() / BLOCK_DIMENSIONS), 1) * BLOCK_DIMENSIONS
    vectors = np.zeros((len(block_pair), width), np.int64)
    vectors[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        block_pair["vector"]
    ).to_numpy()
    ids = block_pair["vec_id"].to_numpy()
    is_query = block_pair["asks"].to_numpy()

    matches = [np.empty((3, 0), np.int64)]
    if is_query.any() and not is_query.all():
        matches.extend(
            top_k_inner_products(
                ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
            )
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def find_nearest_vectors(
    queries_df: DataFrame, candidates_df: DataFrame, k: int = 20
) -> DataFrame:
    """Return up to k candidates per query, ranked by inner product, as (query_id, rank, vec_id, score).

    Both inputs must be in the format returned by `quantise`. Self-matches (same ID) are excluded, and ties are broken
    by the lower ID. Shorter vectors are zero-padded. The result is empty if either input is empty. The search fails
    if the product of two vectors' norms is 2^63 or more, because their score could overflow.
    """
    num_query_blocks = _choose_block_count(queries_df)
    num_candidate_blocks = _choose_block_count(candidates_df)

    def hash_to_block(num_blocks: int) -> str:
        return f"int(pmod(xxhash64(vec_id), {num_blocks}))"

    def explode_blocks(num_blocks: int) -> str:
        return f"explode(sequence(0, {num_blocks - 1}))"

    query_blocks_df = select_columns(
        queries_df,
        "vec_id",
        "vector",
        asks="true",
        row=hash_to_block(num_query_blocks),
        column=explode_blocks(num_candidate_blocks),
    )
    candidate_blocks_df = select_columns(
        candidates_df,
        "vec_id",
        "vector",
        asks="false",
        row=explode_blocks(num_query_blocks),
        column=hash_to_block(num_candidate_blocks),
    )
    block_pairs = (
        query_blocks_df.union(candidate_blocks_df)
        .repartition(num_query_blocks * num_candidate_blocks, "row", "column")
        .groupBy("row", "column")
    )
    matches_df = block_pairs.applyInArrow(
        lambda block_pair: _search_cell(block_pair, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_k(matches_df, ["query_id"], "score DESC", "vec_id", k)
    ranked_df = with_columns(
        top_k_df, rank=f"row_number() {over(['query_id'], 'score DESC, vec_id')}"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
