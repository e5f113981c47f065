"""Numeric model inputs, which encoders assemble into the array column `INPUTS_COLUMN`."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.errors import MissingInputError
from lendgauge.functions.numbers import flag
from lendgauge.functions.syntax import array_of, literal, quoted
from lendgauge.operators.features import Feature, add_features
from lendgauge.operators.frames import (
    with_columns,
    get_numeric_columns,
    get_string_columns,
)

INPUTS_COLUMN = "model_inputs"
CONTRIBUTIONS_COLUMN = "contributions"
NUMERIC_PREFIX = "numeric__"
CATEGORICAL_PREFIX = "categorical__"

# Maximum number of one-hot inputs. Encoders raise an error above this limit.
MAX_SLOTS = 4000


class ModelInput(NamedTuple):
    """A model input's name, source column and SQL expression."""

    name: str
    column: str
    sql: str


def assemble_inputs(rows: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Assemble the model inputs into a single array column."""
    return with_columns(
        rows,
        **{
            INPUTS_COLUMN: f"CAST({array_of(model_input.sql for model_input in inputs)} AS array<double>)"
        },
    )


def to_input_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a batch of input arrays to a matrix with one row per input, mapping nulls to NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(arrays), len(values) // max(len(arrays), 1)).T
    )


def picked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values along the last axis. Indices must be valid: skipping the bounds check cuts runtime by a third."""
    return values.take(indices, -1, mode="wrap")


class NamedInputs:
    """Encoder for an externally trained model that derives each input from its name.

    'numeric__X' maps to column X, and 'categorical__X_L' indicates whether string column X equals L. Columns missing
    from the data are first computed from the feature definitions in `rebuilt`.
    """

    def __init__(
        self,
        input_names: Sequence[str],
        rows: DataFrame,
        rebuilt: Mapping[str, Feature],
    ):
        self.rebuilt = rebuilt
        rows = add_features(rows, rebuilt)
        numeric_cols = get_numeric_columns(rows)
        string_cols = sorted(get_string_columns(rows), key=len, reverse=True)
        self.inputs = [
            self._parse(name, numeric_cols, string_cols) for name in input_names
        ]

    @staticmethod
    def _parse(
        name: str, numeric_cols: Sequence[str], string_cols_longest_first: Sequence[str]
    ) -> ModelInput:
        for column in numeric_cols:
            if name == NUMERIC_PREFIX + column:
                return ModelInput(name, column, quoted(column))
        for column in string_cols_longest_first:
            if name.startswith(prefix := f"{CATEGORICAL_PREFIX}{column}_"):
                return ModelInput(
                    name,
                    column,
                    flag(f"{quoted(column)} = {literal(name.removeprefix(prefix))}"),
                )
        raise MissingInputError(f"The model reads '{name}', which no column provides.")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the derived features and the model input array column."""
        return assemble_inputs(add_features(rows, self.rebuilt), self.inputs)
