"""Scoring, explanation and persistence for tree ensembles trained by this package."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.errors import IntegrityError
from lendgauge.models.ensemble import TreeEnsemble
from lendgauge.models.inputs import INPUTS_COLUMN, to_input_matrix
from lendgauge.models.trees import (
    MAX_NODES,
    collect_nodes,
    build_ensemble_from_nodes,
    with_shap_values,
    with_log_odds,
)
from lendgauge.operators.frames import with_columns, select_columns
from lendgauge.schema import SCORE
from lendgauge.session import map_concurrently
from lendgauge.sources.store import Store


def _save_ensembles(store: Store, parts: Sequence[TreeEnsemble]) -> None:
    """Write one row per ensemble, each in its own batch so that no task has to hold the entire forest."""
    tables = [
        pa.table(
            {
                "part": [index],
                **{name: [values] for name, values in part._asdict().items()},
            }
        )
        for index, part in enumerate(parts)
    ]
    store.write("arrays", store.spark.createDataFrame(pa.concat_tables(tables)))
    store.write_json("layout", "arrays")


def _load_ensembles(store: Store) -> list[TreeEnsemble]:
    """Load the ensembles written by `_save_ensembles`. Return an empty list if the latest save is a Spark ML model."""
    if store.find_json("layout") != "arrays":
        return []
    table = store.read("arrays").toArrow().sort_by("part").select(TreeEnsemble._fields)
    return [
        TreeEnsemble(*(cell.values.to_numpy(zero_copy_only=False) for cell in row))
        for row in zip(*table.columns)
    ]


class SparkTreeEnsemble:
    """Base class for Spark ML tree ensembles. Subclasses define the leaf value expression."""

    family: str
    _model_class: type
    _leaf_value: str

    def __init__(
        self,
        spark: SparkSession,
        model: RandomForestClassificationModel | GBTClassificationModel,
    ):
        self._spark = spark
        self._saved_in: Store | None = None
        self._model = model.setFeaturesCol("_vector").setProbabilityCol("_shares")
        # Disable unused output columns, since each would traverse all trees again.
        self._model.setRawPredictionCol("").setPredictionCol("")

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the probability of default."""
        scored = self._model.transform(
            encoded_df.withColumn("_vector", array_to_vector(INPUTS_COLUMN))
        )
        return scored.withColumn(SCORE, vector_to_array(scored["_shares"])[1]).drop(
            "_vector", "_shares"
        )

    def _tree_weights(self) -> np.ndarray:
        return np.array(self._model.treeWeights)

    def _nodes(self) -> pd.DataFrame:
        """Read the node table from the saved model, which is the only place Spark ML exposes it."""
        if self._saved_in is None:
            self.save(Store(self._spark, None, self.family))
        raw_nodes = self._spark.read.parquet(self._saved_in.path("trees/data")).select(
            "treeID", "nodeData.*"
        )
        nodes = select_columns(
            raw_nodes,
            "leftChild",
            "rightChild",
            tree_id="treeID",
            node_number="id",
            is_leaf="leftChild < 0",
            feature="split.featureIndex",
            threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            missing_left="false",
            cover="rawCount",
            leaf_value=self._leaf_value,
        )
        return collect_nodes(nodes)

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The array representation of the trees."""
        nodes = self._nodes()
        nodes["leaf_value"] *= self._tree_weights()[nodes.tree_id]
        # Spark ML routes values equal to the threshold to the left child.
        nodes["threshold"] = np.nextafter(nodes.threshold, np.inf)
        return build_ensemble_from_nodes(
            nodes, 0, nodes.leftChild, nodes.rightChild, nodes.feature.to_numpy()
        )

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Add each input's SHAP contribution to the sum of the leaf values."""
        return with_shap_values(encoded_df, self.ensemble)

    def save(self, store: Store) -> None:
        """Save the Spark ML model."""
        self._model.write().overwrite().save(store.path("trees"))
        store.write_json("layout", "spark_ml")
        self._saved_in = store

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a model written by `save`."""
        model = cls(store.spark, cls._model_class.load(store.path("trees")))
        model._saved_in = store
        return model


class Forest(SparkTreeEnsemble):
    """Random forest that averages leaf default rates, so contributions are on the probability scale."""

    family = "forest"
    _model_class = RandomForestClassificationModel
    _leaf_value = "impurityStats[1] / (impurityStats[0] + impurityStats[1])"

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return self._model.getNumTrees

    def _tree_weights(self) -> np.ndarray:
        return np.full(self.tree_count, 1 / self.tree_count)

    @classmethod
    def load(cls, store: Store) -> "Forest | JoinedForest":
        """Load a saved forest, whether it was trained as a single model or in parts."""
        if ensembles := _load_ensembles(store):
            return JoinedForest([ForestPart(ensemble) for ensemble in ensembles])
        if store.find_json("layout") or not (part_names := store.find_json("parts")):
            return super().load(store)
        # Earlier versions saved a Spark ML model per part.
        parts = map_concurrently(
            store.spark, lambda name: cls.load(store.within(name)), part_names
        )
        return JoinedForest(list(parts.values()))


class ForestPart(NamedTuple):
    """A subset of a forest's trees, with leaf values scaled to sum to the subset's mean default rate."""

    ensemble: TreeEnsemble

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self.ensemble.roots)


class JoinedForest:
    """A forest that concatenates the trees of several forests in order, weighting every tree equally."""

    family = Forest.family

    def __init__(self, parts: Sequence[Forest | ForestPart]):
        self.parts = parts
        self.tree_count = sum(part.tree_count for part in parts)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the probability of default."""
        ensemble = self.ensemble

        @F.arrow_udf("double")
        def probability(inputs: pa.Array) -> pa.Array:
            leaf_values = (
                ensemble.value.take(leaves)
                for group in ensemble.leaves(to_input_matrix(inputs))
                for leaves in group
            )
            return pa.array(np.minimum(sum(leaf_values), 1.0))

        return encoded_df.withColumn(SCORE, probability(INPUTS_COLUMN))

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The array representation of the trees."""
        reindexed_parts, offset = [], 0
        for part in self.parts:
            trees = part.ensemble
            node_indices = {
                name: getattr(trees, name) + offset
                for name in ("roots", "left", "right")
            }
            reindexed_parts.append(
                trees._replace(
                    **node_indices,
                    value=trees.value * part.tree_count / self.tree_count,
                )
            )
            if (offset := offset + len(trees.value)) > MAX_NODES:
                raise IntegrityError(f"The model has more than {MAX_NODES} nodes.")
        return TreeEnsemble(*map(np.concatenate, zip(*reindexed_parts, strict=True)))

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Add each input's SHAP contribution to the probability."""
        return with_shap_values(encoded_df, self.ensemble)

    def save(self, store: Store) -> None:
        """Save the parts in order, in a format readable by `Forest.load`."""
        _save_ensembles(store, [part.ensemble for part in self.parts])


class Booster(SparkTreeEnsemble):
    """Spark ML gradient-boosted trees. Their predictions sum to half the log-odds, so contributions are doubled."""

    family = "boosted"
    _model_class = GBTClassificationModel
    _leaf_value = "2 * prediction"

    @classmethod
    def load(cls, store: Store) -> "Booster | ArrayBooster":
        """Load a booster saved in either array or Spark ML format."""
        return (
            ArrayBooster(*ensembles)
            if (ensembles := _load_ensembles(store))
            else super().load(store)
        )


class ArrayBooster(NamedTuple):
    """Boosted trees trained on blocks of binned data. Their leaf values sum to the log-odds."""

    ensemble: TreeEnsemble

    family = Booster.family

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the probability of default."""
        return with_log_odds(encoded_df, self.ensemble).drop("margin")

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Add each input's SHAP contribution to the log-odds."""
        return with_shap_values(encoded_df, self.ensemble)

    def save(self, store: Store) -> None:
        """Save the trees in a format readable by `Booster.load`."""
        _save_ensembles(store, [self.ensemble])
