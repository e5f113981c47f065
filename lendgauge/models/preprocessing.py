"""Feature encoders for models trained by this package, fitted on training data only."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from lendgauge.errors import IntegrityError
from lendgauge.functions.numbers import flag
from lendgauge.functions.syntax import quoted
from lendgauge.models.inputs import (
    CATEGORICAL_PREFIX,
    MAX_SLOTS,
    NUMERIC_PREFIX,
    ModelInput,
    assemble_inputs,
)
from lendgauge.operators import scaling
from lendgauge.operators.encoding import LevelCodes
from lendgauge.operators.frames import select_columns, get_string_columns
from lendgauge.operators.scaling import NumericRule, NumericRules
from lendgauge.session import run_concurrently
from lendgauge.sources.store import Store

# All three styles impute and clip numeric features. SKEW_TREATED adds a power transform; LINEAR also standardises
# them and one-hot encodes categorical features. Tree models use target encoding (each level's training risk),
# so a single split can separate many levels.
RAW = "raw"
SKEW_TREATED = "skew_treated"
LINEAR = "linear"


@dataclass(frozen=True)
class Preprocessing:
    """Fitted rules for numeric features and level encodings for categorical features.

    `skipped_powers` records the features whose power transform was skipped because the fitted power is too extreme.
    """

    numbers: NumericRules
    levels: LevelCodes
    one_hot: bool
    skipped_powers: dict[str, float]

    @property
    def features(self) -> list[str]:
        """The source columns required by the encoder."""
        return [*self.numbers, *self.levels.features]

    @cached_property
    def inputs(self) -> list[ModelInput]:
        """The model inputs, with numeric inputs first."""
        numeric_inputs = [
            ModelInput(NUMERIC_PREFIX + name, name, f"coalesce({rule.sql(name)}, 0)")
            for name, rule in self.numbers.items()
        ]
        if not self.one_hot:
            return numeric_inputs + [
                ModelInput(f"risk__{name}", name, quoted(f"{name}_risk"))
                for name in self.levels.features
            ]
        slots = select_columns(
            self.levels.table, "slot", "feature", level="if(pooled, '(rare)', level)"
        ).distinct()
        slots = sorted(slots.take(MAX_SLOTS + 1))
        if len(slots) > MAX_SLOTS:
            raise IntegrityError(
                f"The text features need over {MAX_SLOTS} one-hot inputs. Group their levels first."
            )
        return numeric_inputs + [
            ModelInput(
                f"{CATEGORICAL_PREFIX}{name}_{level}",
                name,
                flag(f"{quoted(f'{name}_slot')} = {slot}"),
            )
            for slot, name, level in slots
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the model input array column, which never contains nulls regardless of the source data."""
        attribute, unseen_value = ("slot", -1) if self.one_hot else ("risk", 0.0)
        encoded_df = assemble_inputs(
            self.levels.attach(df, attribute, unseen_value), self.inputs
        )
        return encoded_df.drop(
            *(f"{name}_{attribute}" for name in self.levels.features)
        )

    def save(self, store: Store) -> None:
        """Save the fitted rules, level encodings and settings."""
        numeric_rules = {name: rule._asdict() for name, rule in self.numbers.items()}
        store.write("levels", self.levels.table)
        settings = {
            "text": self.levels.features,
            "one_hot": self.one_hot,
            "skipped_powers": self.skipped_powers,
        }
        store.write_json("preprocessing", {"numbers": numeric_rules, **settings})

    @classmethod
    def load(cls, store: Store) -> "Preprocessing":
        """Load an encoder written by `save`."""
        settings = store.find_json("preprocessing")
        numeric_rules = {
            name: NumericRule(**rule) for name, rule in settings["numbers"].items()
        }
        return cls(
            numeric_rules,
            LevelCodes(store.read("levels"), settings["text"]),
            settings["one_hot"],
            settings["skipped_powers"],
        )


def _is_power_numerically_stable(rule: NumericRule, power: float) -> bool:
    """Check that the power transform will neither overflow nor round all feature values to the same double."""
    return abs(power - 1) * math.log1p(max(-rule.low, rule.high)) < 40


def _fit_numeric_rules(
    train_df: DataFrame, features: Sequence[str], styles: Collection[str]
) -> tuple[dict[str, NumericRules], dict[str, float]]:
    """Return the fitted numeric rules per style, and the powers skipped as numerically unstable."""
    histogram = scaling.compute_value_histogram(train_df, features)
    clipping_rules = scaling.fit_clipping(histogram, features)
    rules = {RAW: clipping_rules}
    skipped_powers = {}
    if set(styles) - {RAW}:
        # Skip binary features, since a power transform does not change what a model can learn from them.
        non_binary_rules = {
            name: rule
            for name, rule in clipping_rules.items()
            if {rule.low, rule.median, rule.high} != {0, 1}
        }
        fits = scaling.fit_powers(histogram, non_binary_rules)
        stable_fits = {
            name: fit
            for name, fit in fits.items()
            if _is_power_numerically_stable(clipping_rules[name], fit.power)
        }
        skipped_powers = {
            name: fit.power for name, fit in fits.items() if name not in stable_fits
        }
        rules[SKEW_TREATED] = scaling.with_powers(clipping_rules, stable_fits)
    if LINEAR in styles:
        rules[LINEAR] = scaling.fit_standardisation(histogram, rules[SKEW_TREATED])
    return rules, skipped_powers


def fit_preprocessing(
    train_df: DataFrame, features: Sequence[str], styles: Collection[str]
) -> dict[str, Preprocessing]:
    """Fit one encoder per style, computing shared statistics only once."""
    string_cols = [
        name for name in features if name in set(get_string_columns(train_df))
    ]
    numeric_cols = [name for name in features if name not in string_cols]
    (rules, skipped_powers), levels = run_concurrently(
        train_df.sparkSession,
        lambda: _fit_numeric_rules(train_df, numeric_cols, styles),
        lambda: LevelCodes.fit(train_df, string_cols),
    )
    return {
        style: Preprocessing(
            rules[style],
            levels,
            style == LINEAR,
            {} if style == RAW else skipped_powers,
        )
        for style in styles
    }
