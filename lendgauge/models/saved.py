"""Load the tree model stored in a data directory's `tree_nodes` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendgauge.errors import MissingInputError
from lendgauge.functions.syntax import literal
from lendgauge.models.inputs import CATEGORICAL_PREFIX, NUMERIC_PREFIX, NamedInputs
from lendgauge.models.risk_model import RiskModel
from lendgauge.models.trees import BoostedTrees, collect_nodes
from lendgauge.operators.features import (
    CREDIT_FEATURES,
    LEGACY_BANDS,
    LEGACY_FEATURE_NAMES,
    Feature,
    build_legacy_features,
)
from lendgauge.schema import SPLIT
from lendgauge.sources.tables import load_engineered_book, read_table


def _uses_legacy_band(name: str, input_names: Sequence[str]) -> bool:
    """Return whether the model's input levels match the legacy definition of a band rather than the current one."""
    prefix = f"{CATEGORICAL_PREFIX}{name}_"
    levels = {
        input_name.removeprefix(prefix)
        for input_name in input_names
        if input_name.startswith(prefix)
    }
    if levels <= set(CREDIT_FEATURES[name].levels):
        return False
    if levels <= set(LEGACY_BANDS[name].levels):
        return True
    raise MissingInputError(
        f"The model reads the levels {sorted(levels)}, which no version of {name} has together."
    )


def _get_legacy_features_to_rebuild(
    input_names: Sequence[str], records: DataFrame
) -> dict[str, Feature]:
    """Return the legacy features the model needs that are missing from `records` or defined differently there."""
    required = [
        feature
        for feature in set(LEGACY_FEATURE_NAMES) - set(records.columns)
        if any(
            name == NUMERIC_PREFIX + feature
            or name.startswith(f"{CATEGORICAL_PREFIX}{feature}_")
            for name in input_names
        )
    ]
    required += [
        band
        for band in LEGACY_BANDS
        if band in CREDIT_FEATURES and _uses_legacy_band(band, input_names)
    ]
    return (
        {
            name: feature
            for name, feature in build_legacy_features(records).items()
            if name in required
        }
        if required
        else {}
    )


def build_model_from_nodes(nodes: DataFrame, records: DataFrame) -> RiskModel:
    """Build a boosted model from a node table, mapping its inputs to the columns of the engineered records."""
    trees = BoostedTrees(collect_nodes(nodes))
    return RiskModel(
        NamedInputs(
            trees.input_names,
            records,
            _get_legacy_features_to_rebuild(trees.input_names, records),
        ),
        trees,
    )


def load_model_and_records(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> tuple[RiskModel, DataFrame]:
    """Load the model and engineered records from `data_dir`, optionally filtering the records to one split."""
    records = load_engineered_book(spark, data_dir)
    model = build_model_from_nodes(read_table(spark, data_dir, "tree_nodes"), records)
    return model, records.filter(f"{SPLIT} = {literal(split)}") if split else records
