"""Monthly monitoring of the saved model against limits derived from its baselines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendgauge.explanations.attribution import (
    driver_importance,
    input_importance,
    top_drivers,
)
from lendgauge.functions.syntax import literal, month_start, is_in, quoted
from lendgauge.models.saved import load_model_and_records
from lendgauge.operators import drift, limits
from lendgauge.operators.cleaning import IMPUTED_COLUMNS
from lendgauge.operators.frames import (
    with_columns,
    select_columns,
    stack,
    aggregate_by,
    get_string_columns,
    explode_variants,
)
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.outcomes import merge_claims, extract_update_outcomes
from lendgauge.plans.governance import HEADLINE_DRIVERS
from lendgauge.schema import OPERATING_THRESHOLD, RECORD_KEY, SCORE, SPLIT, TARGET, TEST
from lendgauge.session import checkpoint
from lendgauge.sources.store import Store
from lendgauge.sources.tables import OUTCOME_UPDATES, read_table

MODEL_SUBJECT = "model"

_REPORT_MONTH = "report_month"
_IS_TEST = f"{SPLIT} = {literal(TEST)}"


class _Indicator(NamedTuple):
    """A monitored metric. Rates are the mean of `per_record`; stability indexes leave it null."""

    subject: str
    metric: str
    baseline: str
    per_record: str = "double(NULL)"

    @property
    def names(self) -> dict[str, str]:
        """The indicator's key columns, as SQL literals."""
        return {"subject": literal(self.subject), "metric": literal(self.metric)}


def _build_indicators(drivers: Sequence[str], threshold: float) -> list[_Indicator]:
    is_flagged = f"{SCORE} >= {literal(threshold)}"
    indicators = [
        _Indicator(MODEL_SUBJECT, "score_psi", _IS_TEST),
        _Indicator(MODEL_SUBJECT, "review_rate", _IS_TEST, f"int({is_flagged})"),
        _Indicator(
            MODEL_SUBJECT, "recall", _IS_TEST, f"if(label = 1, int({is_flagged}), NULL)"
        ),
        _Indicator(
            MODEL_SUBJECT,
            "precision",
            _IS_TEST,
            f"if({is_flagged} AND label IN (0, 1), label, NULL)",
        ),
    ]
    for name in drivers:
        is_missing = (
            f"{name}_missing_flag"
            if name in IMPUTED_COLUMNS
            else f"int({quoted(name)} IS NULL)"
        )
        indicators.append(_Indicator(name, "top_driver_psi", drift.IS_TRAIN))
        indicators.append(_Indicator(name, "missingness", drift.IS_TRAIN, is_missing))
    return indicators


def _compute_stability_indexes(df: DataFrame, drivers: Sequence[str]) -> DataFrame:
    counts = [
        drift.compute_bucket_counts(
            with_columns(df, **{MODEL_SUBJECT: SCORE}),
            [MODEL_SUBJECT],
            [],
            _IS_TEST,
            _REPORT_MONTH,
        )
    ]
    if drivers:
        string_cols = get_string_columns(df.select(*drivers))
        numeric_cols = [name for name in drivers if name not in string_cols]
        counts.append(
            drift.compute_bucket_counts(
                df, numeric_cols, string_cols, drift.IS_TRAIN, _REPORT_MONTH
            )
        )
    psi_df = aggregate_by(
        drift.compute_psi_bins(stack(counts)),
        ["feature", "side"],
        psi="sum(psi_contribution)",
    )
    metric = f"if(feature = {literal(MODEL_SUBJECT)}, 'score_psi', 'top_driver_psi')"
    return select_columns(
        psi_df, "psi", subject="feature", metric=metric, **{_REPORT_MONTH: "side"}
    )


def _publish(
    store: Store, limit_register: DataFrame, results: DataFrame, alerts: DataFrame
) -> None:
    """Publish the limits, results and alerts as one version. Months without new results keep their existing rows."""
    previous_version = store.current()

    def merge_with_existing(name: str, df: DataFrame) -> DataFrame:
        if (existing_df := previous_version.find(name)) is None:
            return df
        return df.unionByName(
            existing_df.join(results.select(_REPORT_MONTH), _REPORT_MONTH, "left_anti")
        )

    with store.draft() as draft:
        draft.write_all(
            limit_register=lambda: limit_register,
            results=lambda: merge_with_existing("results", results),
            alerts=lambda: merge_with_existing("alerts", alerts),
        )


def run(
    scored_df: DataFrame,
    drivers: Sequence[str],
    store: Store,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Monitor cleaned, scored records using their matured `label`. A rerun overwrites the months present in the input."""
    indicators = {
        f"_rate_{index}": indicator
        for index, indicator in enumerate(_build_indicators(drivers, threshold))
    }
    rate_exprs = {name: indicator.per_record for name, indicator in indicators.items()}
    df = checkpoint(
        select_columns(
            scored_df,
            SPLIT,
            SCORE,
            *drivers,
            **rate_exprs,
            **{_REPORT_MONTH: month_start("reported_at")},
        )
    )

    def unpivot(wide_df: DataFrame, value_col: str, *id_cols: str) -> DataFrame:
        return explode_variants(
            wide_df,
            (
                indicator.names | {value_col: name}
                for name, indicator in indicators.items()
            ),
            *id_cols,
        )

    baselines = {
        name: f"avg({name}) FILTER (WHERE {indicator.baseline})"
        for name, indicator in indicators.items()
    }
    limit_register = checkpoint(
        limits.set_limits(unpivot(aggregate_by(df, **baselines), "baseline_value"))
    )
    monthly_rates = aggregate_by(
        df.dropna(subset=[_REPORT_MONTH]),
        [_REPORT_MONTH],
        **{name: f"avg({name})" for name in indicators},
    )
    keys = [_REPORT_MONTH, "subject", "metric"]
    metrics = unpivot(monthly_rates, "rate", _REPORT_MONTH).join(
        _compute_stability_indexes(df, drivers), keys, "left"
    )
    kpi_df = with_columns(
        join_lookup(metrics, limit_register, keys[1:]), kpi_value="coalesce(rate, psi)"
    )
    kpi_df = checkpoint(
        with_columns(kpi_df, status=limits.status_of("is_floor", "is_floor"))
    )

    results = kpi_df.select(
        *keys, "kpi_value", "baseline_value", "warning_value", "breach_value", "status"
    )
    alerts = kpi_df.filter(is_in("status", limits.LEVELS)).select(
        *results.columns, "follow_up"
    )
    _publish(store, limit_register, results, alerts)
    return results


def monitor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Check the saved model's monthly score drift, driver drift, missingness, review rate and performance on matured labels."""
    model, records = load_model_and_records(spark, data_dir)
    importance = input_importance(model.explain(records.filter(_IS_TEST)), model.inputs)
    drivers = top_drivers(driver_importance(importance), HEADLINE_DRIVERS)
    outcomes = merge_claims(
        extract_update_outcomes(read_table(spark, data_dir, OUTCOME_UPDATES))
    )
    scored_df = join_lookup(
        model.score(records),
        select_columns(outcomes, *RECORD_KEY, matured=TARGET),
        RECORD_KEY,
        "left",
    )
    labelled_df = with_columns(scored_df, label=f"coalesce(matured, {TARGET})")
    return run(
        labelled_df, drivers, Store(spark, output_dir, "model_monitoring"), threshold
    )
