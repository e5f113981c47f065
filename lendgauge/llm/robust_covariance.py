"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the most tightly clustered fraction of its points. It is computed with
concentration steps (C-steps; Rousseeuw and Van Driessen 1999), each of which refits on the points closest to the
previous fit and never increases the determinant. Size-bounded shards of a group first converge independently. Their
pooled result then initialises C-steps over the whole group, in which Spark sums moments over narrow distance bins.

All scales are estimated from the data. A small standard deviation floor only keeps near-constant features usable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.functions.syntax import array_of, over
from lendgauge.llm.corpus import build_lookup
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.session import checkpoint

POINTS_PER_SHARD = 4096

_SHELLS_PER_LOG_UNIT = 64
# Iteration stops once no group's log determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence, starting from one or two degrees of freedom."""
    half = value / 2
    base_cdf = math.erf(math.sqrt(half)) if dof % 2 else 1 - math.exp(-half)
    steps = range(2 - dof % 2, dof, 2)
    return base_cdf - math.exp(-half) * sum(
        half ** (step / 2) / math.gamma(step / 2 + 1) for step in steps
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(arrays: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(arrays) + 1) * arrays[0].size, arrays.ravel()
    )


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for `width`-dimensional points `x`, fitted on a `support` fraction of each `group`."""

    width: int
    support: float = 0.6
    least_spread: float = 1e-3

    @cached_property
    def _consistency(self) -> float:
        """Consistency factor: the ratio of a normal distribution's covariance to that of its central fraction."""
        return self.support / chi_square_cdf(
            chi_square_quantile(self.support, self.width), self.width + 2
        )

    def _ellipsoids(
        self, moments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute centres, whitening matrices and log determinants from the first and second raw moments."""
        centres = moments[..., : self.width]
        second_moments = moments[..., self.width :]
        rows, columns = np.tril_indices(self.width)
        scatter = np.zeros((*centres.shape, self.width))
        scatter[..., rows, columns] = (
            second_moments - centres[..., rows] * centres[..., columns]
        )
        cholesky_factors = np.linalg.cholesky(
            self._consistency * scatter + self.least_spread**2 * np.eye(self.width)
        )
        return (
            centres,
            np.linalg.inv(cholesky_factors),
            2 * np.log(np.linalg.diagonal(cholesky_factors)).sum(-1),
        )

    def _concentrate(
        self, points: np.ndarray, distances: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run C-steps, starting from the points with the smallest `distances`, until the determinant converges."""
        rows, columns = np.tril_indices(self.width)
        terms = np.hstack([points, points[:, rows] * points[:, columns]])
        n_support = math.ceil(self.support * len(points))
        best_log_determinant = math.inf
        while True:
            moments = terms[np.argsort(distances, kind="stable")[:n_support]].mean(0)
            centre, whitening, log_determinant = self._ellipsoids(moments)
            if log_determinant > best_log_determinant - 1e-6:
                return log_determinant, moments
            best_log_determinant = log_determinant
            distances = np.square((points - centre) @ whitening.T).sum(1)

    def _fit_shard(self, shard: pa.Table) -> pa.Table:
        """Return the best fit from three deterministic initialisations: two median-centred and one mean-centred."""
        points = _to_matrix(shard["x"].combine_chunks())
        points = points[np.lexsort(points.T)]
        deviations = np.abs(points - np.median(points, 0))
        initial_residuals = (
            deviations,
            deviations / np.hypot(np.median(deviations, 0), self.least_spread),
            (points - points.mean(0)) / np.hypot(points.std(0), self.least_spread),
        )
        fits = (
            self._concentrate(points, np.square(residuals).sum(1))
            for residuals in initial_residuals
        )
        _, moments = min(fits, key=lambda fit: fit[0])
        return pa.table(
            {
                "group": shard["group"][:1],
                "n": [len(points)],
                "moments": _to_list_array(moments[None]),
            }
        )

    def _estimates(self, fits: DataFrame) -> DataFrame:
        """Convert each group's `moments` to an ellipsoid and compute its gain over the `previous` log determinant."""

        def compute_ellipsoids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                centres, whitenings, log_determinants = self._ellipsoids(
                    _to_matrix(batch["moments"])
                )
                gains = batch["previous"].to_numpy() - log_determinants
                ellipsoids = {
                    "centre": _to_list_array(centres),
                    "whitening": _to_list_array(whitenings),
                }
                passthrough = {
                    name: batch[name] for name in ("group", "size", "moments")
                }
                yield pa.record_batch(
                    passthrough
                    | ellipsoids
                    | {"log_determinant": log_determinants, "gain": gains}
                )

        schema = (
            "group string, size bigint, moments array<double>, centre array<double>, whitening array<double>, "
            "log_determinant double, gain double"
        )
        return checkpoint(fits.mapInArrow(compute_ellipsoids, schema))

    @property
    def _terms(self) -> list[str]:
        products = (
            f"x[{row}] * x[{column}]"
            for row, column in zip(*np.tril_indices(self.width), strict=True)
        )
        return [*(f"x[{row}]" for row in range(self.width)), *products]

    def _start(self, points: DataFrame) -> DataFrame:
        shard_counts = aggregate_by(
            points, ["group"], shards=f"ceil(count(*) / {POINTS_PER_SHARD})"
        )
        sharded = with_columns(
            build_lookup(shard_counts, ["group"]).join(points),
            shard="pmod(xxhash64(point_id), shards)",
        )
        fits = sharded.groupBy("group", "shard").applyInArrow(
            lambda shard: self._fit_shard(shard),
            "group string, n bigint, moments array<double>",
        )
        pooled_moments = array_of(
            f"sum(n * moments[{index}]) / sum(n)" for index in range(len(self._terms))
        )
        # A single-shard group has already converged.
        previous_expr = "if(count(*) > 1, double('inf'), double('-inf'))"
        return self._estimates(
            aggregate_by(
                fits,
                ["group"],
                size="sum(n)",
                moments=pooled_moments,
                previous=previous_expr,
            )
        )

    def _step(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step over all points. The distance bin at the support cutoff gets a fractional weight."""
        with_distances = self.distances(points, estimates).filter("centre IS NOT NULL")
        binned = with_columns(
            with_distances, shell=f"floor({_SHELLS_PER_LOG_UNIT} * log1p(distance))"
        )
        sums = array_of(f"sum({term})" for term in self._terms)
        bins = aggregate_by(
            binned,
            ["group", "shell"],
            n="count(*)",
            sums=sums,
            previous="max(log_determinant)",
        )
        remaining_support = f"ceil({self.support}D * sum(n) {over(['group'])}) - sum(n) {over(['group'], 'shell')} + n"
        support_bins = with_columns(
            bins,
            part=f"least(({remaining_support}) / n, 1)",
            size=f"sum(n) {over(['group'])}",
        ).filter("part > 0")
        moments = array_of(
            f"sum(part * sums[{index}]) / sum(part * n)"
            for index in range(len(self._terms))
        )
        return self._estimates(
            aggregate_by(
                support_bins,
                ["group"],
                size="max(size)",
                moments=moments,
                previous="max(previous)",
            )
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one estimate per group from (group, point_id, x) rows. Point ids must be unique within a group."""
        points = checkpoint(points)
        estimates = self._start(points)
        while (
            unconverged := estimates.filter(f"gain > {_CONVERGENCE_TOLERANCE}")
        ).count():
            estimates = estimates.filter(f"gain <= {_CONVERGENCE_TOLERANCE}").union(
                self._step(points, unconverged)
            )
        return estimates

    def shrink(
        self, estimates: DataFrame, parents: DataFrame, shrinkage_midpoint: int
    ) -> DataFrame:
        """Shrink each estimate towards its `parent`, weighted by group size. A single point gets almost no weight."""
        with_parents = build_lookup(
            select_columns(parents, parent="group", inherited="moments"), ["parent"]
        ).join(estimates)
        weight = f"1 / (1 + pow({shrinkage_midpoint} / size, 2))"
        shrunk_moments = f"zip_with(moments, inherited, (own, wider) -> wider + {weight} * (own - wider))"
        return self._estimates(
            select_columns(
                with_parents,
                "group",
                "size",
                moments=shrunk_moments,
                previous="log_determinant",
            )
        )

    def distances(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add the Mahalanobis `distance` of `x` from its group's estimate, or null if the group has no estimate."""
        whitened = (
            " + ".join(
                f"whitening[{row * self.width + i}] * (x[{i}] - centre[{i}])"
                for i in range(row + 1)
            )
            for row in range(self.width)
        )
        distance = (
            f"sqrt({' + '.join(f'pow({coordinate}, 2)' for coordinate in whitened)})"
        )
        ellipsoids = build_lookup(
            estimates.select("group", "centre", "whitening", "log_determinant"),
            ["group"],
        )
        return with_columns(ellipsoids.join(df, "left"), distance=distance)
