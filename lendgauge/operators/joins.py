"""Skew-resistant lookup joins for adding per-group results to DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.numbers import total
from lendgauge.functions.syntax import column_list, quoted
from lendgauge.operators.frames import with_columns, select_columns, aggregate_by
from lendgauge.session import checkpoint, get_slice_count

BROADCAST_THRESHOLD_BYTES = 128 * 2**20


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an equi-join in which null keys match."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of any size, with one row per key, salting hot keys by a hash of `salt_columns`.

    A key gets one salt per slice's worth of rows, so there are fewer hot keys than slices. This bounds the hot-key
    broadcast and the replication of lookup rows. `df` is not persisted, but its keys are scanned two extra times.
    """
    key_hash_expr = f"xxhash64({column_list(keys)})"
    rows_per_slice = df.count() // get_slice_count(df.sparkSession) + 1
    salt_counts_df = aggregate_by(
        select_columns(df, _key=key_hash_expr),
        ["_key"],
        _salts=f"ceil(count(*) / {rows_per_slice})",
    )
    hot_keys_df = F.broadcast(checkpoint(salt_counts_df.filter("_salts > 1")))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = (
            with_columns(input_df, _key=key_hash_expr)
            .join(hot_keys_df, "_key", "left")
            .fillna(1, ["_salts"])
        )
        return with_columns(joined_df, _salt=salt_expr).drop("_key", "_salts")

    salted_df = add_salt(df, f"pmod(xxhash64({column_list(salt_columns)}), _salts)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0L, _salts - 1))")
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate size from each row's byte length as a string plus 8 bytes per field, a slight overestimate."""
    return (
        aggregate_by(
            df, size=total(f"octet_length(string(struct(*))) + {8 * len(df.columns)}")
        )
        .first()
        .size
    )


class LookupTable:
    """A lookup table with one row per key, for null-safe joins.

    The table is checkpointed once, and broadcast only if its measured size is within the threshold.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.table = checkpoint(table)
        self._keys = keys
        self._is_small = _estimate_size_in_bytes(self.table) <= broadcast_bytes

    def join_even(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a DataFrame whose keys are not skewed."""
        return null_safe_join(
            df,
            F.broadcast(self.table) if self._is_small else self.table,
            self._keys,
            how,
        )

    def join_split(
        self, df: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to a DataFrame that is too large to checkpoint. `salt_columns` must vary within each key."""
        return (
            self.join_even(df, how)
            if self._is_small
            else salted_join(df, self.table, self._keys, salt_columns, how)
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to any DataFrame. If the lookup is large, salt `df` and replicate lookup rows across their key's salts."""
        if self._is_small:
            return self.join_even(df, how)
        # Random salts also spread duplicate rows; checkpointing keeps each row's salt stable across task retries.
        salted_df = checkpoint(
            with_columns(df, _salt=f"int(rand() * {get_slice_count(df.sparkSession)})")
        )
        replicated_df = self.join_even(
            select_columns(salted_df, *self._keys, "_salt").distinct()
        )
        return null_safe_join(
            salted_df, replicated_df, [*self._keys, "_salt"], how
        ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key."""
    return LookupTable(lookup_df, keys).join(df, how)
