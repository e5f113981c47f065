"""Structured Streaming jobs that monitor the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.numbers import bucketize, ratio, total
from lendgauge.functions.syntax import literal, month_start
from lendgauge.operators.drift import baseline_cuts, compute_psi_bins, psi_severity
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    combine_by_key,
    stack,
    aggregate_by,
    explode_variants,
)
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.metrics import IS_VALID_SCORE
from lendgauge.operators.outcomes import IS_VALID_UPDATE
from lendgauge.operators.quantiles import DECILES
from lendgauge.schema import (
    MODEL_NAME,
    OPERATING_THRESHOLD,
    RECORD_KEY,
    SCORE,
    SCORE_ID,
    SPLIT,
    TARGET,
    TEST,
)
from lendgauge.session import checkpoint
from lendgauge.sources.store import Store
from lendgauge.sources.tables import (
    MODEL_SCORES,
    OUTCOME_UPDATES,
    read_table,
    read_table_stream,
)
from lendgauge.streaming.runner import catch_up
from lendgauge.streaming.state import (
    update_running_totals,
    deduplicate_stream,
    track_key_history,
)

_MODEL_MONTH_KEYS = (MODEL_NAME, "score_month")
_IS_VALID = f"{MODEL_NAME} IS NOT NULL AND {IS_VALID_SCORE}"
_IS_VALID_AND_DATED = f"({_IS_VALID} AND scored_at IS NOT NULL)"
_SCORE_GROUP_KEYS = (*_MODEL_MONTH_KEYS, "flagged")


def _assign_buckets(scores: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add each score's baseline bucket, which is null for a model without a baseline."""
    return with_columns(
        join_lookup(scores, cuts, [MODEL_NAME], "left"),
        bucket=f"nvl2(cuts, {bucketize('value', 'cuts', DECILES - 1)}, NULL)",
    )


def _get_score_baseline(
    spark: SparkSession, data_dir: str, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket boundaries and counts of each model's test scores, computed on the first run and then reused."""
    if store.has("baseline_counts"):
        return store.read("baseline_cuts"), store.read("baseline_counts")
    test_scores = read_table(spark, data_dir, MODEL_SCORES).filter(
        f"{_IS_VALID} AND {SPLIT} = {literal(TEST)}"
    )
    distinct_scores = checkpoint(
        select_columns(
            test_scores, SCORE_ID, MODEL_NAME, value=f"{SCORE} + 0D"
        ).distinct()
    )
    cuts = store.write("baseline_cuts", baseline_cuts(distinct_scores, [MODEL_NAME]))
    return cuts, store.write(
        "baseline_counts",
        aggregate_by(
            _assign_buckets(distinct_scores, cuts),
            [MODEL_NAME, "bucket"],
            copies="count(*)",
        ),
    )


def _compute_score_drift(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    monthly_stats = aggregate_by(
        totals,
        _MODEL_MONTH_KEYS,
        score_count="sum(copies)",
        average_score="sum(mass) / sum(copies)",
        review_rate="sum(flagged) / sum(copies)",
    )
    counts = stack(
        [
            with_columns(baseline, in_baseline="true"),
            with_columns(totals, in_baseline="false", side="score_month"),
        ]
    )
    monthly_psi = aggregate_by(
        with_columns(compute_psi_bins(counts, MODEL_NAME), score_month="side"),
        _MODEL_MONTH_KEYS,
        psi="sum(psi_contribution)",
    )
    return with_columns(
        combine_by_key(_MODEL_MONTH_KEYS, monthly_stats, monthly_psi),
        severity=psi_severity("psi"),
    )


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Monitor each model's monthly review rate and score drift (PSI), using its test scores as the baseline.

    Redelivered scores are deduplicated. Rows without a model name, timestamp or valid probability are quarantined.
    """
    store = Store(spark, output_dir, "score_drift_stream")
    cuts, baseline = _get_score_baseline(spark, data_dir, store)
    score_stream = read_table_stream(spark, data_dir, MODEL_SCORES, files_per_batch)

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        bucketed = _assign_buckets(batch_df, cuts)
        keys = [*_MODEL_MONTH_KEYS, "bucket"]
        counts = aggregate_by(
            bucketed,
            keys,
            copies="count(*)",
            mass="sum(value)",
            flagged=f"count_if(value >= {literal(threshold)})",
        )
        store.publish(
            "drift",
            _compute_score_drift(
                update_running_totals(store, batch_id, counts, keys), baseline
            ),
        )

    valid_scores = select_columns(
        score_stream.filter(_IS_VALID_AND_DATED),
        SCORE_ID,
        MODEL_NAME,
        score_month=month_start("scored_at"),
        value=SCORE,
    )
    catch_up(
        deduplicate_stream(valid_scores),
        update_drift,
        store,
        score_stream.filter(f"{_IS_VALID_AND_DATED} IS NOT TRUE"),
    )
    return store.published("drift")


def _preaggregate_batches(
    scores: DataFrame, outcome_updates: DataFrame, store: Store
) -> DataFrame:
    """Return a stream with a few rows per record and batch: new score counts by group and the latest outcome update.

    A replayed batch does not overwrite its completed output directory, so the returned stream never reads it twice.
    """

    def write_batch_aggregates(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = aggregate_by(
            batch_df,
            [*RECORD_KEY, *_SCORE_GROUP_KEYS],
            scores=f"count({SCORE_ID})",
            report="max(report)",
        )
        aggregates = with_columns(aggregates, source_batch=f"{batch_id}L")
        if store.has(f"batches/{batch_id}"):
            # Force evaluation: the state store commits a batch only when all its rows have been computed.
            aggregates.write.save(format="noop", mode="append")
        else:
            store.write(f"batches/{batch_id}", aggregates)

    outcomes = select_columns(
        outcome_updates, *RECORD_KEY, report=f"struct(observed_at, update_id, {TARGET})"
    )
    catch_up(
        stack([deduplicate_stream(scores), outcomes]), write_batch_aggregates, store
    )
    return store.spark.readStream.schema(store.read("batches/0").schema).parquet(
        store.path("batches/*")
    )


def _compute_match_deltas(batch_aggregates: DataFrame) -> DataFrame:
    """For each record in a batch, emit its score counts under the latest outcome and retract its previous counts."""
    states = [
        {
            "entries": entries,
            "sign": sign,
            "outcome": f"array_max({entries}.report).{TARGET}",
        }
        for entries, sign in (("known", "1"), ("earlier", "-1"))
    ]
    entries = explode_variants(
        track_key_history(batch_aggregates, RECORD_KEY), states
    ).selectExpr("sign", "outcome", "inline(entries)")
    return select_columns(
        entries.filter("scores > 0"),
        *_SCORE_GROUP_KEYS,
        "outcome",
        scores="sign * scores",
    )


def _compute_realised_performance(totals: DataFrame) -> DataFrame:
    conditions = {
        "score_count": "true",
        "matured_count": "outcome IS NOT NULL",
        "true_positive": "outcome = 1 AND flagged",
        "false_positive": "outcome = 0 AND flagged",
        "false_negative": "outcome = 1 AND NOT flagged",
    }
    return with_columns(
        aggregate_by(
            totals,
            _MODEL_MONTH_KEYS,
            **{
                name: total(f"if({condition}, scores, 0)")
                for name, condition in conditions.items()
            },
        ),
        realised_default_rate=ratio("true_positive + false_negative", "matured_count"),
        recall=ratio("true_positive", "true_positive + false_negative"),
        precision=ratio("true_positive", "true_positive + false_positive"),
    )


def stream_matured_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Match predictions with outcomes that arrive months later, to track realised default rate, recall and precision.

    Either stream may run ahead of the other, and the latest outcome update for a record supersedes earlier ones.
    """
    store = Store(spark, output_dir, "matured_performance_stream")
    scores = select_columns(
        read_table_stream(spark, data_dir, MODEL_SCORES, files_per_batch).filter(
            _IS_VALID_AND_DATED
        ),
        SCORE_ID,
        *RECORD_KEY,
        MODEL_NAME,
        score_month=month_start("scored_at"),
        flagged=f"{SCORE} >= {literal(threshold)}",
    )
    outcome_updates = read_table_stream(
        spark, data_dir, OUTCOME_UPDATES, files_per_batch
    ).filter(IS_VALID_UPDATE)

    def update_performance(deltas: DataFrame, batch_id: int) -> None:
        store.publish(
            "performance",
            _compute_realised_performance(
                update_running_totals(
                    store, batch_id, deltas, [*_SCORE_GROUP_KEYS, "outcome"]
                )
            ),
        )

    catch_up(
        _compute_match_deltas(
            _preaggregate_batches(
                scores, outcome_updates, store.of(f"{store.job}_digests")
            )
        ),
        update_performance,
        store,
    )
    return store.published("performance")
