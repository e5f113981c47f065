"""Categorical feature encoding, with levels fitted on the training set."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from lendgauge.functions.numbers import flag, ratio
from lendgauge.functions.syntax import array_of, literal, is_in, quoted, map_values
from lendgauge.operators.features import LEVEL_ORDERS
from lendgauge.operators.frames import with_columns, melt, select_columns, aggregate_by
from lendgauge.operators.joins import join_lookup
from lendgauge.operators.ordering import with_running_totals, slice_by_range
from lendgauge.schema import TARGET, UNKNOWN
from lendgauge.session import checkpoint

MIN_LEVEL_ROWS = 50
MAX_INLINE_LEVELS = 500


def level_or_unknown(feature: str) -> str:
    """Return SQL for a categorical feature's level, replacing null with 'Unknown'."""
    return f"coalesce({quoted(feature)}, {literal(UNKNOWN)})"


class LevelCodes:
    """Fitted categorical encodings, stored as a table with one row per feature and level.

    `code` is a level's index within its feature, in code point order. `slot` is its index in the combined
    one-hot vector, where the rare (`pooled`) levels of a feature share one slot. `risk` is the level's
    default rate minus the overall default rate, or 0 for pooled levels.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        inline_levels: int = MAX_INLINE_LEVELS,
    ):
        self.table = table
        self.features = tuple(features)
        self._inline_levels = inline_levels

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        min_rows: int = MIN_LEVEL_ROWS,
        target: str = TARGET,
    ) -> "LevelCodes":
        """Fit the encodings on the training set. Null is treated as the level 'Unknown'."""
        level_counts_df = aggregate_by(
            melt(
                train_df,
                {name: level_or_unknown(name) for name in features},
                ("feature", "level"),
                label=quoted(target),
            ),
            ["feature", "level"],
            row_count="count(*)",
            defaults="count_if(label = 1)",
            levels="1",
            frequent=flag(f"count(*) >= {min_rows}"),
        )
        sum_columns = ["row_count", "defaults", "levels", "frequent"]
        cumulative_df = checkpoint(
            with_running_totals(
                slice_by_range(level_counts_df, ["feature", "level"]),
                ["feature"],
                ["level"],
                sum_columns,
            )
        )
        widths = dict(
            aggregate_by(
                cumulative_df, ["feature"], width="sum(frequent) + 1 - min(frequent)"
            ).collect()
        )
        slot_offsets = dict(
            zip(
                features,
                accumulate((widths.get(name, 0) for name in features), initial=0),
                strict=False,
            )
        )
        table = select_columns(
            cumulative_df,
            "feature",
            "level",
            "row_count",
            pooled="frequent = 0",
            code="int(levels_before)",
            slot=f"int({map_values('feature', slot_offsets)} + if(pooled, frequent_total, frequent_before))",
            risk=f"if(pooled, 0, defaults / row_count - {ratio('defaults_total', 'row_count_total')})",
        )
        return cls(table, features)

    @cached_property
    def _few_levels(self) -> list[Row] | None:
        head = self.table.take(self._inline_levels + 1)
        return head if len(head) <= self._inline_levels else None

    @cached_property
    def width(self) -> int:
        """The size of the one-hot vector."""
        return (
            aggregate_by(self.table, width="coalesce(max(slot) + 1, 0)").first().width
        )

    def attach(self, df: DataFrame, attribute: str, unseen_value: float) -> DataFrame:
        """Add X_<attribute> for each feature X. Small mappings are inlined as expressions; large ones are joined."""
        if self._few_levels is not None:
            mappings = {name: {} for name in self.features}
            for row in sorted(self._few_levels, key=lambda row: -row.row_count):
                mappings[row.feature][row.level] = row[attribute]
            encoding_exprs = {
                f"{name}_{attribute}": map_values(
                    level_or_unknown(name), mapping, literal(unseen_value)
                )
                for name, mapping in mappings.items()
            }
            return with_columns(df, **encoding_exprs)
        for name in self.features:
            lookup_df = select_columns(
                self.table.filter(f"feature = {literal(name)}"),
                _level="level",
                _code=attribute,
            )
            joined_df = join_lookup(
                with_columns(df, _level=level_or_unknown(name)),
                lookup_df,
                ["_level"],
                "left",
            )
            encoded_df = with_columns(
                joined_df, _code=f"coalesce(_code, {literal(unseen_value)})"
            )
            df = encoded_df.drop("_level").withColumnRenamed(
                "_code", f"{name}_{attribute}"
            )
        return df

    def ordinal(self, df: DataFrame) -> DataFrame:
        """Add X_code for each feature X, using -1 for levels unseen in training."""
        return self.attach(df, "code", -1)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add the sparse one-hot vector as `width` and ascending `active_slots`. Unseen levels set no slot."""
        slot_columns = [f"{name}_slot" for name in self.features]
        active_slots_expr = f"array_remove({array_of(map(quoted, slot_columns))}, -1)"
        return with_columns(
            self.attach(df, "slot", -1),
            width=literal(self.width),
            active_slots=active_slots_expr,
        ).drop(*slot_columns)


def ordinal_code(
    feature: str, level_orders: Mapping[str, Sequence[str]] = LEVEL_ORDERS
) -> str:
    """Return SQL for a level's index in its feature's documented order, or -1 if it is not listed."""
    return map_values(
        level_or_unknown(feature),
        {level: index for index, level in enumerate(level_orders[feature])},
        "-1",
    )


def find_undocumented_levels(
    df: DataFrame, level_orders: Mapping[str, Sequence[str]] = LEVEL_ORDERS
) -> DataFrame:
    """Return the observed levels that are missing from `level_orders`, with their row counts."""
    existing_columns = set(df.columns)
    undocumented_exprs = {
        name: f"if({is_in(level_or_unknown(name), levels)}, NULL, {level_or_unknown(name)})"
        for name, levels in level_orders.items()
        if name in existing_columns
    }
    undocumented_df = melt(df, undocumented_exprs, ("feature", "level")).filter(
        "level IS NOT NULL"
    )
    return aggregate_by(undocumented_df, ["feature", "level"], row_count="count(*)")
