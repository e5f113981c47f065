"""Exact, deterministic permutation feature importance for tree models.

The permuted dataset for a column is a self cross join: every row is paired with every donor row, which supplies that
column's value. It is never materialised. The trees cannot distinguish donors between two adjacent split thresholds, so
donors fall into a few groups. Each row is scored once per group and weighted by the group's size, which makes the cost
linear in the row count rather than quadratic.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.explanations.attribution import inputs_by_column, names_of
from lendgauge.functions.syntax import array_of, literal, over
from lendgauge.models.ensemble import TreeEnsemble
from lendgauge.models.inputs import INPUTS_COLUMN, to_input_matrix
from lendgauge.models.risk_model import RiskModel
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.metrics import RANKING_METRIC_COLUMNS, compute_margin_metrics
from lendgauge.schema import TARGET
from lendgauge.session import checkpoint

_BASELINE_INDEX = -1
_SCORE_BATCH_SIZE = 2**18


class _DonorGroups(NamedTuple):
    """A column's donor groups, each with a row count and a representative value for each of the column's `inputs`."""

    inputs: Sequence[int]
    values: np.ndarray
    counts: np.ndarray


def _representative_value(ensemble: TreeEnsemble, input_index: int) -> str:
    """Build an expression for the lowest value that takes the same branch as the input value at every split."""
    thresholds = np.unique(
        ensemble.threshold[~ensemble.is_leaf & (ensemble.feature == input_index)]
    )
    candidates = array_of(map(literal, [-np.inf, *thresholds]))
    return f"array_max(filter({candidates}, threshold -> threshold <= {INPUTS_COLUMN}[{input_index}]))"


def _find_donor_groups(
    encoded_df: DataFrame,
    ensemble: TreeEnsemble,
    column_inputs: Sequence[Sequence[int]],
) -> dict[int, _DonorGroups]:
    """Collect the donor groups for each column. There are about as many groups as the model has split thresholds."""
    group_keys = array_of(
        array_of(_representative_value(ensemble, index) for index in inputs)
        for inputs in column_inputs
    )
    exploded_df = encoded_df.selectExpr(
        f"posexplode(cast({group_keys} AS array<array<double>>)) AS (column, kind)"
    )
    group_counts = defaultdict(list)
    for column, *key_and_count in aggregate_by(
        exploded_df, ["column", "kind"], rows="count(*)"
    ).collect():
        group_counts[column].append(key_and_count)
    donors_by_column = {
        _BASELINE_INDEX: _DonorGroups([], np.empty((0, 1)), np.ones(1, np.int64))
    }
    for column, entries in group_counts.items():
        values, counts = zip(*entries, strict=True)
        donors_by_column[column] = _DonorGroups(
            column_inputs[column], np.array(values, float).T, np.array(counts)
        )
    return donors_by_column


def _count_pairs(
    ensemble: TreeEnsemble, donors: _DonorGroups, inputs: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Count all (row, donor) pairs by margin and label. Only splits on the permuted column are evaluated per group."""
    permuted_inputs = dict(enumerate(inputs)) | dict(
        zip(donors.inputs, donors.values[..., None], strict=True)
    )
    margins = sum(
        ensemble.tree_values(permuted_inputs),
        np.zeros((len(donors.counts), len(labels))),
    )
    unique_margins, margin_indices = np.unique(margins, return_inverse=True)
    counts = np.zeros((2, len(unique_margins)), np.int64)
    np.add.at(
        counts, (labels, margin_indices.reshape(margins.shape)), donors.counts[:, None]
    )
    return {"value": unique_margins, "good": counts[0], "bad": counts[1]}


def permutation_importance(model: RiskModel, labelled_df: DataFrame) -> DataFrame:
    """Compute exact baseline and permuted ranking metrics for each feature column of a boosted model.

    Rank 1 is the column whose permutation gives the lowest average precision. Derived columns are not recomputed.
    """
    ensemble = model.predictor.ensemble
    column_inputs = inputs_by_column(model.inputs)
    encoded_df = checkpoint(
        select_columns(
            model.encoder.encode(labelled_df), INPUTS_COLUMN, label=f"int({TARGET})"
        )
    )
    donors_by_column = _find_donor_groups(
        encoded_df, ensemble, list(column_inputs.values())
    )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, labels = (
                to_input_matrix(batch[INPUTS_COLUMN]),
                batch["label"].to_numpy(),
            )
            for column, donors in donors_by_column.items():
                chunk_size = _SCORE_BATCH_SIZE // len(donors.counts) + 1
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(labels), chunk_size)
                ):
                    counts = _count_pairs(
                        ensemble, donors, inputs[:, chunk], labels[chunk]
                    )
                    yield pa.record_batch(
                        {
                            "column": np.full(len(counts["value"]), column, np.int32),
                            **counts,
                        }
                    )

    partial_counts_df = encoded_df.mapInArrow(
        count_partition_pairs, "column int, value double, good bigint, bad bigint"
    )
    # Sum as decimals because the pair count overflows a bigint at about three billion rows.
    sum_exprs = {name: f"sum(cast({name} AS decimal(28)))" for name in ("good", "bad")}
    metrics_df = compute_margin_metrics(
        checkpoint(aggregate_by(partial_counts_df, ["column", "value"], **sum_exprs)),
        ["column"],
    )
    comparison_df = select_columns(
        metrics_df,
        raw_feature=f"get({names_of(list(column_inputs))}, column)",
        **{
            name: f"max(if(column = {_BASELINE_INDEX}, {name}, NULL)) {over([])}"
            for name in RANKING_METRIC_COLUMNS
        },
        **{f"shuffled_{name}": name for name in RANKING_METRIC_COLUMNS},
    )
    rank_expr = f"row_number() {over([], 'round(shuffled_pr_auc, 12), raw_feature')}"
    return with_columns(
        comparison_df.filter("raw_feature IS NOT NULL"), importance_rank=rank_expr
    )
