"""Reports that explain the saved tree model on the test records."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.explanations import (
    anchors,
    attribution,
    counterfactuals,
    permutation,
    samples,
)
from lendgauge.functions.numbers import has_valid_label
from lendgauge.models.inputs import CONTRIBUTIONS_COLUMN
from lendgauge.models.saved import load_model_and_records
from lendgauge.operators.features import BUSINESS_SEGMENTS
from lendgauge.schema import ROW_ID, SCORE, SEED, TARGET, TEST
from lendgauge.session import checkpoint
from lendgauge.sources.tables import load_labelled_scores


def explanation_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample 1,500 test scores per logged model: highest-risk, borderline, misclassified and a random remainder."""
    return samples.explanation_sample(
        load_labelled_scores(spark, data_dir, TEST), seed=seed
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test record's score into exact additive contributions from the model inputs."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    return attribution.contribution_rows(model.explain(records), model.inputs)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in test performance when each column is permuted, to identify unneeded features."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    return permutation.permutation_importance(
        model, records.filter(has_valid_label(TARGET))
    )


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and direction of each model input's contributions on the test records."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    return attribution.input_importance(model.explain(records), model.inputs)


def segment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the magnitude and direction of the top eight drivers' contributions by business segment."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    contributions_df = checkpoint(
        model.explain(records).select(CONTRIBUTIONS_COLUMN, *BUSINESS_SEGMENTS)
    )
    driver_ranking = attribution.driver_importance(
        attribution.input_importance(contributions_df, model.inputs)
    )
    return attribution.segment_effects(
        contributions_df,
        model.inputs,
        attribution.top_drivers(driver_ranking),
        BUSINESS_SEGMENTS,
    )


def local_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record's reason codes: the inputs that raise and lower its score most."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    return attribution.reason_codes(model.explain(records), model.inputs)


def anchor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an anchor rule of up to three conditions per high-risk test record, with its coverage and precision."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    required_columns = dict.fromkeys(
        [
            ROW_ID,
            TARGET,
            SCORE,
            CONTRIBUTIONS_COLUMN,
            *(model_input.column for model_input in model.inputs),
        ]
    )
    return anchors.anchor_rules(
        checkpoint(model.explain(records).select(*required_columns)), model.inputs
    ).drop("operands")


def counterfactual_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each test record under counterfactual changes to its pricing, amount, income and credit history."""
    model, records = load_model_and_records(spark, data_dir, TEST)
    return counterfactuals.rescore_scenarios(records, model)


def best_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterfactual scenario that most reduces each test record's score."""
    return counterfactuals.best_scenarios(counterfactual_scenarios(spark, data_dir))
