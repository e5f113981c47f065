"""Tests for steps repeated on every refit: checkpoint reads and the Yeo-Johnson power search."""

import numpy as np
import pytest

from lendgauge.operators import scaling
from lendgauge.sources.store import checkpoint_columnar


def test_columnar_checkpoint_supports_column_pruning(spark, capsys):
    projected_df = checkpoint_columnar(
        spark.range(0, 3, 1, 1).selectExpr("id", "string(id) AS note")
    ).select("id")
    projected_df.explain("formatted")
    assert "ReadSchema: struct<id:bigint>" in capsys.readouterr().out
    assert sorted(row.id for row in projected_df.collect()) == [0, 1, 2]


@pytest.mark.parametrize("median", [-2.0, 3.0])
def test_grid_sums_reproduce_transformed_variance_for_each_power(median):
    values = np.array([-9.0, -2.0, 0.0, 3.0, 40.0])
    counts = np.array([1, 4, 2, 3, 1])
    grid_sums = list(scaling._compute_grid_sums(values, counts, median, 1.01, 0.25))
    assert len(grid_sums) == 33
    for sums in grid_sums:
        powers = np.where(values >= 0, sums["power"], 2 - sums["power"])
        transformed = np.sign(values) * ((1 + np.abs(values)) ** powers - 1) / powers
        variance = (
            sums["squares"] / sums["n"] - (sums["y"] / sums["n"]) ** 2
        ) * np.exp(2 * sums["scale"])
        assert variance == pytest.approx(transformed.repeat(counts).var(), rel=1e-9)
