"""Mix sources to target weights with Pareto order sampling (Rosén 1997), using only SQL functions.

If a source's target is r times its size, each of its documents gets floor(r) guaranteed copies. The remaining words
come from a fixed-size sample: documents are ranked by their random odds divided by their inclusion odds, then selected
in that order until their cumulative word count is closest to the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of, literal
from lendgauge.llm.corpus import (
    SEED,
    VERSION_EXPR,
    WORD_PATTERN,
    build_lookup,
    seeded_uniform,
)
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.joins import LookupTable
from lendgauge.operators.ordering import (
    SLICE,
    with_row_numbers,
    with_running_totals,
    slice_by_range,
)
from lendgauge.session import checkpoint, get_slice_count

# Longer documents are somewhat more likely to be sampled than short fragments.
LENGTH_PREFERENCE_EXPR = "size / (size + 200)"


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sort_keys = ["unnamed", "source"]
    sources_df = checkpoint(
        select_columns(documents, "source", unnamed="source IS NULL").distinct()
    )
    numbered_df = with_row_numbers(
        slice_by_range(sources_df, sort_keys), [], sort_keys, "place"
    )
    weights = array_of(literal(float(weight)) for weight in cycle)
    return select_columns(
        numbered_df, "source", weight=f"{weights}[int((place - 1) % {len(cycle)})]"
    )


def _targets(sources_df: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's target by water-filling: raise the words per unit weight until no new source hits its cap."""
    cap = f"double({max_copies} * source_size)"
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = f"weight * {literal(level)} < {cap}"
        remaining = f"{literal(float(volume))} * sum(source_size) - sum(if({is_uncapped}, 0, {cap}))"
        n_uncapped, next_level = aggregate_by(
            sources_df,
            open=f"count_if({is_uncapped})",
            level=f"try_divide({remaining}, sum(if({is_uncapped}, weight, 0)))",
        ).first()
        if next_level is None or n_uncapped == prev_n_uncapped:
            return with_columns(
                sources_df, target=f"least(weight * {literal(level)}, {cap})"
            )
        level = max(level, next_level)
        prev_n_uncapped = n_uncapped


def _add_sampling_ranks(df: DataFrame, sources: LookupTable) -> DataFrame:
    """Add guaranteed copies (`certain`), remaining words (`missing`), `inclusion` probability and Pareto `rank`.

    Preferences adjust the probability around the source's sampling fraction while keeping it in [0, 1] and preserving
    the expected word count. Ranks are scaled per source so that half of them fall below 1.
    """
    df = with_columns(
        sources.join(df), certain="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    df = with_columns(df, missing="target - certain * source_size")
    df = with_columns(df, share="coalesce(try_divide(missing, source_size), 0)")
    df = with_columns(
        df, inclusion="share + share * (1 - share) * (preference - mean_preference)"
    )
    odds_ratio = "try_divide(luck / (1 - luck), try_divide(inclusion, 1 - inclusion))"
    return with_columns(df, rank=f"{odds_ratio} * try_divide(share, 1 - share)")


def _last_ranks(ranked_df: DataFrame) -> DataFrame:
    """Return the highest sampled rank per source. Running totals are sliced so no single task sorts a whole source."""
    word_counts_df = aggregate_by(
        ranked_df.filter("rank IS NOT NULL"),
        ["source", "missing", "rank"],
        words="sum(size)",
    )
    sliced_df = with_columns(
        word_counts_df,
        **{
            SLICE: f"int({get_slice_count(ranked_df.sparkSession)} * rank / (1 + rank))"
        },
    )
    cumulative_df = with_running_totals(
        sliced_df, ["source"], ["rank"], ["words"], totals=False
    )
    return aggregate_by(
        cumulative_df.filter("words_before + words / 2 < missing"),
        ["source"],
        last_rank="max(rank)",
    )


class Mixture:
    """Per-document copy counts for a mixture of `volume` times the corpus word count.

    `weights` has the columns source and weight; sources without a positive weight are not sampled. Each source is
    capped at `max_copies` times its word count, and the excess is redistributed to the others by weight. `preference`
    is an SQL expression in [0, 1] over `size` and the document's columns in `row` that adjusts inclusion probabilities.

    A document's size is the word count of its full text, or 0 for null text. A null source is treated as its own
    source. Sampling depends only on seed, id and text, so it is deterministic and allows null ids. Duplicate rows each
    count but are sampled as one unit, and a source misses its target by at most half the size of the unit at the
    cutoff. `documents` preserves all other columns regardless of their names. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        volume: float = 1.0,
        max_copies: int = 2,
        preference: str = LENGTH_PREFERENCE_EXPR,
        seed: int = SEED,
    ):
        word_count = f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0))"
        sized_df = select_columns(
            documents,
            "doc_id",
            "source",
            version=VERSION_EXPR,
            size=word_count,
            row="struct(*)",
        )
        self._wide = with_columns(
            sized_df,
            luck=seeded_uniform(seed),
            preference=f"least(greatest(double({preference}), 0D), 1D)",
        )
        self._narrow = checkpoint(self._wide.drop("row", "version"))

        mean_preference = "coalesce(try_divide(sum(size * preference), sum(size)), 0)"
        stats_df = aggregate_by(
            self._narrow,
            ["source"],
            source_size="sum(size)",
            mean_preference=mean_preference,
        )
        positive_weights_df = aggregate_by(
            weights.filter("weight > 0"), ["source"], weight="double(sum(weight))"
        )
        weighted_df = checkpoint(
            build_lookup(positive_weights_df, ["source"])
            .join_even(stats_df, "left")
            .fillna(0.0, ["weight"])
        )
        self._sources = build_lookup(
            _targets(weighted_df, volume, max_copies), ["source"]
        )
        self._last_ranks = build_lookup(
            _last_ranks(_add_sampling_ranks(self._narrow, self._sources)), ["source"]
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_cutoff_df = self._last_ranks.join(
            _add_sampling_ranks(df, self._sources), "left"
        )
        return with_columns(
            with_cutoff_df, copies="int(certain) + int((rank <= last_rank) IS TRUE)"
        )

    def allocation(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target, inclusion and copies for each input row."""
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
        )
        return self._with_copies(self._narrow).select(*columns)

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated according to its copy count."""
        exploded_df = with_columns(
            self._with_copies(self._wide), copy="explode(array_repeat(0, copies))"
        )
        return exploded_df.select("row.*")
