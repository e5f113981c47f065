"""Isotonic recalibration: the non-decreasing mapping from scores to default rates that minimises squared error.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each slice of a model's distinct
scores is therefore pooled independently, and adjacent slices are then merged in a tree reduction. Pooled block rates
are distinct fractions, so n records yield at most about n^(2/3) blocks, and no task merges more than `MERGE_FAN_IN`
such results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import quoted
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.ordering import SLICE, slice_by_value
from lendgauge.schema import MODEL_NAME, SCORE, TARGET
from lendgauge.session import get_slice_count

CALIBRATED_SCORE = "calibrated_probability"
MERGE_FAN_IN = 16

_BLOCK_SCHEMA = f"{MODEL_NAME} string, {SLICE} int, low double, high double, row_count bigint, default_count bigint"
_NUM_CELLS = 1024


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks of one model and slice until their default rates are strictly increasing."""
    blocks = blocks.sort_by("low")
    low, high, row_counts, default_counts = (
        blocks[name].to_numpy()
        for name in ("low", "high", "row_count", "default_count")
    )
    while not (is_increasing := np.diff(default_counts / row_counts) > 0).all():
        starts = np.flatnonzero(np.append(True, is_increasing))
        low, high = low[starts], np.maximum.reduceat(high, starts)
        row_counts = np.add.reduceat(row_counts, starts)
        default_counts = np.add.reduceat(default_counts, starts)
    keys = {name: blocks[name][: len(low)] for name in (MODEL_NAME, SLICE)}
    return pa.table(
        keys
        | {
            "low": low,
            "high": high,
            "row_count": row_counts,
            "default_count": default_counts,
        }
    )


def _pool_slices(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(MODEL_NAME, SLICE).applyInArrow(
        _pool_adjacent_violators, _BLOCK_SCHEMA
    )


def fit_calibration_maps(
    scores: DataFrame, score_col: str = SCORE, target: str = TARGET
) -> DataFrame:
    """Fit an isotonic regression to each model's labelled scores, returning one `rate` per `low` to `high` score block."""
    sliced = slice_by_value(
        select_columns(
            scores, MODEL_NAME, low=f"{quoted(score_col)} + 0D", label=quoted(target)
        ),
        "low",
    )
    score_counts = aggregate_by(
        sliced,
        [MODEL_NAME, SLICE, "low"],
        high="low",
        row_count="count(*)",
        default_count="sum(label)",
    )
    blocks = _pool_slices(score_counts)
    num_slices = get_slice_count(scores.sparkSession)
    while num_slices > 1:
        blocks = _pool_slices(
            with_columns(blocks, **{SLICE: f"int({SLICE} DIV {MERGE_FAN_IN})"})
        )
        num_slices = math.ceil(num_slices / MERGE_FAN_IN)
    return with_columns(blocks.drop(SLICE), rate="default_count / row_count")


def apply_calibration_maps(
    scores: DataFrame, calibration_maps: DataFrame, score_col: str = SCORE
) -> DataFrame:
    """Add the calibrated probability for scores in [0, 1].

    The result is linearly interpolated between blocks, constant outside the fitted range, and null for models
    without a calibration map.
    """
    window = f"OVER (PARTITION BY {MODEL_NAME} ORDER BY low)"
    segments = with_columns(
        calibration_maps,
        start=f"nvl2(lag(low) {window}, low, 0)",
        next=f"lead(struct(low, rate)) {window}",
    )
    bin_ids_expr = f"sequence(int(start * {_NUM_CELLS}), int(coalesce(next.low, 1) * {_NUM_CELLS}))"
    segments_by_bin = aggregate_by(
        with_columns(segments, _cell=f"explode({bin_ids_expr})"),
        [MODEL_NAME, "_cell"],
        _stretches="collect_list(struct(start, high, rate, next))",
    )
    score_expr = quoted(score_col)
    joined = join_lookup(
        with_columns(scores, _cell=f"int({score_expr} * {_NUM_CELLS})"),
        segments_by_bin,
        [MODEL_NAME, "_cell"],
        "left",
    )
    joined = with_columns(
        joined,
        _own=f"array_max(filter(_stretches, stretch -> stretch.start <= {score_expr}))",
    )
    rate_delta_expr = f"({score_expr} - _own.high) / (_own.next.low - _own.high) * (_own.next.rate - _own.rate)"
    calibrated_expr = f"least(_own.rate + if({score_expr} > _own.high, coalesce({rate_delta_expr}, 0), 0), _own.next.rate)"
    return with_columns(joined, **{CALIBRATED_SCORE: calibrated_expr}).drop(
        "_cell", "_stretches", "_own"
    )
