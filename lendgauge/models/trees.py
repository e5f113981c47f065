"""Scoring and explanation for boosted trees stored as a node table.

The table has the columns tree_id, node_number, is_leaf, feature, threshold, missing_left, cover and leaf_value.
Each tree's root is node 1, and node k has the children 2k and 2k + 1.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.functions.syntax import literal
from lendgauge.models.ensemble import TreeEnsemble
from lendgauge.models.inputs import CONTRIBUTIONS_COLUMN, INPUTS_COLUMN, to_input_matrix
from lendgauge.operators.frames import with_columns
from lendgauge.schema import SCORE
from lendgauge.sources.store import Store

# Models are sent to every executor, so their size is checked on load.
MAX_NODES = 10_000_000


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect a node table to the driver, raising an error if it is empty or exceeds `MAX_NODES` rows."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if table.num_rows == 0:
        raise MissingInputError("The model's node table is empty.")
    if table.num_rows > MAX_NODES:
        raise IntegrityError(f"The model has more than {MAX_NODES} nodes.")
    return table.to_pandas()


def build_ensemble_from_nodes(
    nodes: pd.DataFrame,
    root: int,
    left: pd.Series,
    right: pd.Series,
    feature: np.ndarray,
) -> TreeEnsemble:
    """Build an ensemble from a node table, given the root node number and each node's child node numbers."""
    node_index = pd.MultiIndex.from_arrays([nodes.tree_id, nodes.node_number])
    children = [
        node_index.get_indexer(pd.MultiIndex.from_arrays([nodes.tree_id, numbers]))
        for numbers in (left, right)
    ]
    children = [
        np.where(nodes.is_leaf, np.arange(len(nodes)), indices) for indices in children
    ]
    if min(indices.min() for indices in children) < 0:
        raise IntegrityError("The model has a split that lacks a child.")
    node_attributes = (
        nodes[name].to_numpy()
        for name in ("threshold", "missing_left", "cover", "leaf_value")
    )
    roots = np.flatnonzero(nodes.node_number == root)
    sorted_roots = roots[np.argsort(nodes.tree_id.to_numpy()[roots])]
    return TreeEnsemble(
        sorted_roots, *children, np.where(nodes.is_leaf, 0, feature), *node_attributes
    )


def with_shap_values(encoded_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add an array of SHAP values and a `base_value`, which together sum to the ensemble's raw prediction."""

    @F.arrow_udf("array<double>")
    def shapley_values(inputs: pa.Array) -> pa.Array:
        values = ensemble.shapley_values(to_input_matrix(inputs))
        return pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1) * len(values), values.T.ravel()
        )

    return with_columns(
        encoded_df.withColumn(CONTRIBUTIONS_COLUMN, shapley_values(INPUTS_COLUMN)),
        base_value=literal(ensemble.expected_value),
    )


def with_log_odds(encoded_df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add the log-odds (the sum of the leaf values) as `margin`, and the corresponding probability of default."""

    @F.arrow_udf("double")
    def margin(inputs: pa.Array) -> pa.Array:
        return pa.array(ensemble.predict(to_input_matrix(inputs)))

    return with_columns(
        encoded_df.withColumn("margin", margin(INPUTS_COLUMN)),
        **{SCORE: "1 / (1 + exp(-margin))"},
    )


class BoostedTrees:
    """Boosted trees whose leaf values sum to the log-odds of default."""

    family = "boosted_nodes"

    def __init__(self, nodes: pd.DataFrame, input_names: Sequence[str] | None = None):
        self.nodes = nodes
        self.input_names = (
            sorted(set(nodes.feature[~nodes.is_leaf]))
            if input_names is None
            else list(input_names)
        )
        left = 2 * nodes.node_number.astype("int64")
        self.ensemble = build_ensemble_from_nodes(
            nodes,
            1,
            left,
            left + 1,
            pd.Index(self.input_names).get_indexer(nodes.feature),
        )

    @classmethod
    def of(cls, ensemble: TreeEnsemble, input_names: Sequence[str]) -> Self:
        """Create a model by converting an ensemble to a node table."""
        tree_ids, node_numbers = np.zeros((2, len(ensemble.value)), np.int64)
        tree_ids[ensemble.roots], node_numbers[ensemble.roots] = (
            np.arange(len(ensemble.roots)),
            1,
        )
        for level, _ in ensemble.levels():
            parents = level[~ensemble.is_leaf[level]]
            for offset, children in enumerate(
                (ensemble.left[parents], ensemble.right[parents])
            ):
                tree_ids[children], node_numbers[children] = (
                    tree_ids[parents],
                    2 * node_numbers[parents] + offset,
                )
        columns = {
            "tree_id": tree_ids,
            "node_number": node_numbers,
            "is_leaf": ensemble.is_leaf,
            "feature": np.where(
                ensemble.is_leaf, "", np.array(input_names, object)[ensemble.feature]
            ),
            "threshold": np.where(ensemble.is_leaf, 0.0, ensemble.threshold),
            "missing_left": ensemble.missing_left,
            "cover": ensemble.cover,
            "leaf_value": np.where(ensemble.is_leaf, ensemble.value, 0.0),
        }
        return cls(pd.DataFrame(columns)[node_numbers > 0], input_names)

    def first(self, tree_count: int) -> Self:
        """Return a model containing only the first `tree_count` trees, ordered by ID."""
        selected_ids = np.unique(self.nodes.tree_id)[:tree_count]
        return type(self)(
            self.nodes[self.nodes.tree_id.isin(selected_ids)], self.input_names
        )

    def save(self, store: Store) -> None:
        """Save the node table and the ordered input names."""
        store.write(
            "nodes",
            store.spark.createDataFrame(
                pa.Table.from_pandas(self.nodes, preserve_index=False)
            ),
        )
        store.write_json("inputs", self.input_names)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a model written by `save`."""
        return cls(collect_nodes(store.read("nodes")), store.find_json("inputs"))

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `margin` and the probability of default."""
        return with_log_odds(encoded_df, self.ensemble)

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Add each input's SHAP contribution to the log-odds."""
        return with_shap_values(encoded_df, self.ensemble)
