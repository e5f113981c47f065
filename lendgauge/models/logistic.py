"""Logistic regression baseline, fitted by Newton's method with gradients and Hessians aggregated in Spark."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from lendgauge.functions.numbers import balanced_sum
from lendgauge.functions.syntax import array_of, literal
from lendgauge.models.examples import Examples
from lendgauge.models.inputs import CONTRIBUTIONS_COLUMN, INPUTS_COLUMN, to_input_matrix
from lendgauge.operators.frames import with_columns, aggregate_by
from lendgauge.schema import SCORE
from lendgauge.session import checkpoint
from lendgauge.sources.store import Store

_MAX_ITERATIONS = 25
_BLOCK_CELLS = 2**18
_BLOCK_SCHEMA = "labels binary, inputs binary, low array<double>, high array<double>, total array<double>"


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model. `means` holds the training mean of each input."""

    intercept: float
    coefficients: list[float]
    means: list[float]

    family = "logistic"

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `margin` (log-odds) and the probability of default."""
        terms = [
            f"{literal(weight)} * {INPUTS_COLUMN}[{index}]"
            for index, weight in enumerate(self.coefficients)
        ]
        margins_df = with_columns(
            encoded_df, margin=balanced_sum([literal(self.intercept), *terms])
        )
        return with_columns(margins_df, **{SCORE: "1 / (1 + exp(-margin))"})

    def explain(self, encoded_df: DataFrame) -> DataFrame:
        """Add each input's contribution to the log-odds: coefficient * (value - training mean)."""
        pairs = list(zip(self.coefficients, self.means, strict=True))
        terms = (
            f"{literal(weight)} * ({INPUTS_COLUMN}[{index}] - {literal(mean)})"
            for index, (weight, mean) in enumerate(pairs)
        )
        base_value = self.intercept + sum(weight * mean for weight, mean in pairs)
        return with_columns(
            encoded_df,
            **{CONTRIBUTIONS_COLUMN: array_of(terms)},
            base_value=literal(base_value),
        )

    def save(self, store: Store) -> None:
        """Save the fitted parameters."""
        store.write_json("logistic", vars(self))

    @classmethod
    def load(cls, store: Store) -> "Logistic":
        """Load a model written by `save`."""
        return cls(**store.find_json("logistic"))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack examples into compressed blocks that are cheap to rescan, with the min, max and sum of each input."""
    for batch in filter(len, batches):
        rows_per_block = _BLOCK_CELLS // (len(batch[INPUTS_COLUMN][0]) + 1) + 1
        for start in range(0, len(batch), rows_per_block):
            batch_slice = batch[start : start + rows_per_block]
            inputs = to_input_matrix(batch_slice[INPUTS_COLUMN])
            block = {
                "labels": (batch_slice["label"].to_numpy() == 1).tobytes(),
                "inputs": pa.compress(inputs.tobytes(), "zstd", asbytes=True),
            }
            stats = {
                "low": inputs.min(1),
                "high": inputs.max(1),
                "total": inputs.sum(1),
            }
            yield pa.RecordBatch.from_pylist([block | stats])


def _block_gradient_and_hessian(
    means: np.ndarray,
    varying: np.ndarray,
    class_weights: np.ndarray,
    point: np.ndarray,
    block: Row,
) -> np.ndarray:
    """Return a block's gradient stacked above its Hessian.

    `point` holds the intercept followed by the coefficients of the centred inputs.
    """
    labels = np.frombuffer(block.labels, np.uint8)
    inputs = np.frombuffer(
        pa.decompress(block.inputs, 8 * len(means) * len(labels), "zstd")
    )
    design = np.ones((len(point), len(labels)))
    np.subtract(
        inputs.reshape(len(means), len(labels))[varying],
        means[varying, None],
        out=design[1:],
    )
    margins = point @ design
    weights = class_weights[labels]
    softplus = np.logaddexp(0, margins)
    gradient = design @ (weights * (np.exp(margins - softplus) - labels))
    design *= np.sqrt(weights * np.exp(margins - 2 * softplus))
    return np.vstack([gradient, design @ design.T])


def _solve_normal_equations(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, using diagonal preconditioning to handle differently scaled inputs."""
    scales = np.sqrt(np.maximum(np.diag(matrix), np.finfo(float).tiny))
    return np.linalg.lstsq(matrix / np.outer(scales, scales), rhs / scales)[0] / scales


def _initial_coefficients(
    gradient: np.ndarray, hessian: np.ndarray, class_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a standardised ridge regression to the labels' smoothed log-odds, using the gradient and Hessian at zero."""
    low, high = np.log1p(2 * class_weights) * (-1, 1)
    moments = hessian / hessian[0, 0]
    ridge = 2 * penalty / (high - low) * (np.diag(moments) - moments[0] ** 2)
    rhs = (low + high) / 2 * moments[0] - (high - low) * gradient / (4 * hessian[0, 0])
    return _solve_normal_equations(moments + np.diag(ridge), rhs)


@dataclass(frozen=True)
class LogisticSettings:
    """Settings for minimising the summed, class-balanced log loss plus `l2` / 2 times the squared coefficients."""

    l2: float = 1.0

    family = Logistic.family

    def fit(self, examples: Examples) -> Logistic:
        """Fit on all examples by Newton's method, which needs a few passes where L-BFGS needs hundreds."""
        blocks_df = checkpoint(examples.arrays.mapInArrow(_pack_blocks, _BLOCK_SCHEMA))
        block_stats_df = blocks_df.selectExpr(
            "posexplode(arrays_zip(low, high, total)) AS (input, cell)"
        )
        input_stats_df = aggregate_by(
            block_stats_df,
            ["input"],
            total="sum(cell.total)",
            varies="min(cell.low) < max(cell.high)",
        )
        input_stats = sorted(input_stats_df.collect())
        class_counts = np.array([examples.non_defaults, examples.defaults])
        means = np.array([row.total for row in input_stats]) / class_counts.sum()
        # Exclude constant inputs: they make the normal equations singular, and their coefficients are 0 anyway.
        varying = np.flatnonzero([row.varies for row in input_stats])
        class_weights = class_counts.sum() / 2 / class_counts
        num_params = len(varying) + 1
        blocks_rdd = blocks_df.select("labels", "inputs").rdd

        def compute_derivatives(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sums = blocks_rdd.map(
                partial(
                    _block_gradient_and_hessian, means, varying, class_weights, point
                )
            ).treeReduce(add)
            return sums[0], sums[1:]

        def undo_centring(point: np.ndarray) -> np.ndarray:
            return np.append(point[0] - point[1:] @ means[varying], point[1:])

        derivatives_at_zero = compute_derivatives(np.zeros(num_params))

        def solve(curvature: float, tolerance: float) -> np.ndarray:
            point = _initial_coefficients(
                *derivatives_at_zero, class_weights, self.l2 / curvature
            )
            for _ in range(_MAX_ITERATIONS):
                gradient, hessian = compute_derivatives(point)
                penalties = np.append(
                    0, np.full(num_params - 1, self.l2 * hessian[0, 0] / curvature)
                )
                step = _solve_normal_equations(
                    hessian + np.diag(penalties), gradient + penalties * point
                )
                point = point - step
                if np.abs(undo_centring(step)).max() < tolerance:
                    break
            return point

        # As in Spark ML, the penalty is scaled by the loss curvature, so estimate the curvature with a coarse fit first.
        _, hessian = compute_derivatives(solve(class_counts.sum() / 4, tolerance=0.05))
        solution = undo_centring(solve(hessian[0, 0], tolerance=1e-5))
        coefficients = np.zeros(len(input_stats))
        coefficients[varying] = solution[1:]
        return Logistic(float(solution[0]), coefficients.tolist(), means.tolist())
