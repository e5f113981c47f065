"""Feature encoder implementing the documented preprocessing plan, with one strategy per feature group."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from lendgauge.errors import IntegrityError, MissingInputError
from lendgauge.functions.numbers import flag
from lendgauge.functions.syntax import literal, quoted
from lendgauge.models.inputs import (
    CATEGORICAL_PREFIX,
    MAX_SLOTS,
    NUMERIC_PREFIX,
    ModelInput,
    assemble_inputs,
)
from lendgauge.operators import scaling
from lendgauge.operators.encoding import ordinal_code, level_or_unknown
from lendgauge.operators.features import LEVEL_ORDERS
from lendgauge.operators.frames import (
    melt,
    aggregate_by,
    create_small_df,
    get_string_columns,
)
from lendgauge.sources.store import Store


class EncodedFeature(NamedTuple):
    """One element of the model input array and the SQL expression that computes it."""

    feature: str
    preprocessing_group: str
    level: str | None
    sql: str


def _encode_numeric_features(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    binary_cols: set[str],
    standardise: bool,
) -> Iterator[EncodedFeature]:
    histogram = scaling.compute_value_histogram(train_df, numeric_cols)
    clipping_rules = scaling.fit_clipping(histogram, numeric_cols)
    medians = {
        name: rule.median
        for name, rule in clipping_rules.items()
        if rule.median is not None
    }
    rules = {
        name: scaling.NumericRule(medians[name], -math.inf, math.inf)
        for name in medians
        if name not in binary_cols
    }
    for name, rule in (
        scaling.fit_standardisation(histogram, rules) if standardise else rules
    ).items():
        yield EncodedFeature(name, "continuous", None, rule.sql(name))
    for name in filter(binary_cols.__contains__, medians):
        # The median of a binary column equals its mode, or 0.5 on a tie.
        yield EncodedFeature(
            name,
            "binary",
            None,
            f"coalesce({quoted(name)}, {int(medians[name] > 0.5)})",
        )


def _encode_nominal_features(
    train_df: DataFrame, nominal_cols: Sequence[str]
) -> Iterator[EncodedFeature]:
    melted_df = melt(
        train_df,
        {name: level_or_unknown(name) for name in nominal_cols},
        ("feature", "level"),
    )
    levels = melted_df.distinct().take(MAX_SLOTS + 1)
    if len(levels) > MAX_SLOTS:
        raise IntegrityError(
            f"The text features need over {MAX_SLOTS} one-hot inputs. Group their levels first."
        )
    for name, level in sorted(
        levels, key=lambda row: (nominal_cols.index(row.feature), row.level)
    ):
        yield EncodedFeature(
            name, "nominal", level, flag(f"{level_or_unknown(name)} = {literal(level)}")
        )


@dataclass(frozen=True)
class DocumentedEncoding:
    """Imputes continuous (median) and binary (mode) features, and encodes nominal (one-hot) and ordinal (rank) ones."""

    entries: Sequence[EncodedFeature]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        train_filter: str = "true",
        level_orders: Mapping[str, Sequence[str]] = LEVEL_ORDERS,
        standardise: bool = False,
    ) -> Self:
        """Fit imputation values and category levels on the rows matching `train_filter`.

        A numeric column is treated as binary if its non-null values across all of `df` are 0 or 1.
        """
        train_df = df.filter(train_filter)
        if train_df.isEmpty():
            raise MissingInputError(
                "There are no training rows to learn the preprocessing from."
            )
        string_cols = get_string_columns(df.select(*features))
        numeric_cols = [name for name in features if name not in string_cols]
        binary_checks = {
            name: f"every({quoted(name)} IN (0, 1))" for name in numeric_cols
        }
        is_binary = aggregate_by(df, _rows="count(*)", **binary_checks).first()
        return cls(
            [
                *_encode_numeric_features(
                    train_df,
                    numeric_cols,
                    {name for name in numeric_cols if is_binary[name]},
                    standardise,
                ),
                *_encode_nominal_features(
                    train_df, [name for name in string_cols if name not in level_orders]
                ),
                *(
                    EncodedFeature(
                        name, "ordinal", None, ordinal_code(name, level_orders)
                    )
                    for name in string_cols
                    if name in level_orders
                ),
            ]
        )

    @property
    def features(self) -> list[str]:
        """The source columns required by the encoder."""
        return list(dict.fromkeys(entry.feature for entry in self.entries))

    @property
    def inputs(self) -> list[ModelInput]:
        """The model inputs, ordered by preprocessing group."""
        return [
            ModelInput(
                (
                    NUMERIC_PREFIX + name
                    if level is None
                    else f"{CATEGORICAL_PREFIX}{name}_{level}"
                ),
                name,
                sql,
            )
            for name, _, level, sql in self.entries
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the model input array column, which never contains nulls."""
        return assemble_inputs(df, self.inputs)

    def save(self, store: Store) -> None:
        """Save the metadata and SQL expression of each encoded feature."""
        schema = ", ".join(
            ["position int", *(f"{name} string" for name in EncodedFeature._fields)]
        )
        indexed_entries = (
            (position, *entry) for position, entry in enumerate(self.entries)
        )
        store.write("entries", create_small_df(store.spark, indexed_entries, schema))

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            [
                EncodedFeature(*entry)
                for _, *entry in sorted(store.read("entries").collect())
            ]
        )
