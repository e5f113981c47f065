"""A versioned merge-on-read table with one row per key, which can be read during updates.

The table is a sequence of Parquet *layers*. An update appends a layer containing only the changed rows and a tombstone
for each deleted key, so write volume scales with the update rather than the table. Readers merge the layers and keep
the latest row per key. When there are too many layers, the newest are compacted into one. Files are never modified or
deleted, so every version stays readable and an interrupted write leaves the latest version intact.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendgauge.functions.numbers import total
from lendgauge.functions.syntax import column_list, quoted
from lendgauge.operators.frames import with_columns, select_columns, stack, aggregate_by
from lendgauge.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    LookupTable,
    null_safe_join,
)
from lendgauge.operators.ordering import get_last_per_key
from lendgauge.session import checkpoint
from lendgauge.sources.store import Store

TOMBSTONE_COLUMN = "_removed"
MAX_LAYERS = 12


class Layer(NamedTuple):
    """A Parquet directory with at most one row per key. `key_bytes` is the estimated broadcast size of its keys."""

    folder: str
    rows: int
    key_bytes: int


class Manifest(NamedTuple):
    """A table version: its schema, layers (oldest first) and writer metadata. Version 0 means no table exists yet."""

    version: int
    schema: dict | None
    layers: list[Layer]
    notes: dict[str, Any]

    @classmethod
    def of(cls, record: dict | None) -> Self:
        """Build a manifest from a commit record."""
        if record is None:
            return cls(0, None, [], {})
        return cls(**record | {"layers": [Layer(*layer) for layer in record["layers"]]})


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest layer no larger than all newer layers combined, or else the second-to-last index.

    This amortizes a layer's rewrite over at least as many newer rows, so small updates never rewrite a large table.
    """
    return next(
        (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        ),
        len(sizes) - 2,
    )


class KeyedTable:
    """The keyed table `name` in a store. The first update sets the schema. Null is a valid key value."""

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        most_layers: int = MAX_LAYERS,
    ):
        self._store = store.within(name)
        self._keys = list(keys)
        self._most_layers = most_layers

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of a version, defaulting to the latest."""
        commits = self._store.commits
        return Manifest.of(
            commits.latest() if version is None else commits.read(version)
        )

    def read(self, version: int | None = None) -> DataFrame | None:
        """Read a version, defaulting to the latest. Return None before the first update."""
        manifest = self.manifest(version)
        return self._live(manifest) if manifest.version else None

    def apply(self, changes_df: DataFrame, **notes: Any) -> None:
        """Write changes with unique keys without reading the table. A true `TOMBSTONE_COLUMN` deletes the row's key."""
        self._add(self.manifest(), changes_df, notes)

    def upsert(
        self,
        source_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Replace rows matching the source keys with `merge(matched_df, source_df)`, deleting any keys it omits.

        Only changed rows are written. If nothing changed, no new version is committed.
        """
        manifest = self.manifest()
        if not manifest.version:
            self._add(manifest, merge(source_df.limit(0), source_df), notes)
        elif not (source_df := checkpoint(source_df)).isEmpty():
            source_keys = LookupTable(
                select_columns(source_df, *self._keys).distinct(), self._keys
            )
            matched_df = checkpoint(source_keys.join_even(self._live(manifest), "semi"))
            merged_df = select_columns(
                merge(matched_df, source_df), *matched_df.columns
            )
            deleted_keys_df = null_safe_join(
                select_columns(matched_df, *self._keys),
                select_columns(merged_df, *self._keys),
                self._keys,
                "anti",
            )
            self._add(
                manifest,
                stack(
                    [
                        merged_df.exceptAll(matched_df),
                        with_columns(deleted_keys_df, **{TOMBSTONE_COLUMN: "true"}),
                    ]
                ),
                notes,
            )

    def apply_in_steps(
        self, changes_df: DataFrame, step_column: str, notes_by_step: Mapping[str, dict]
    ) -> None:
        """Commit one version per key of `notes_by_step`, from the changes whose `step_column` matches it as a string.

        A single job writes all layers, then the versions are committed in order. No compaction is run.
        """
        manifest = self.manifest()
        folder = f"layers/{uuid.uuid4().hex}"
        steps_df = with_columns(
            changes_df, _step=f"string({quoted(step_column)})"
        ).drop(step_column)
        schema, conformed_df = self._conformed(manifest, steps_df, "_step")
        conformed_df.hint("rebalance", "_step").write.parquet(
            self._store.path(folder), partitionBy="_step"
        )
        written_df = self._store.spark.read.schema(conformed_df.schema).parquet(
            self._store.path(folder)
        )
        sizes = {
            step: size for step, *size in self._sizes(written_df, "_step").collect()
        }
        for step, notes in notes_by_step.items():
            new_layers = (
                [Layer(f"{folder}/_step={step}", *sizes[step])] if step in sizes else []
            )
            manifest = self._commit(
                manifest._replace(
                    schema=schema, layers=manifest.layers + new_layers, notes=notes
                )
            )

    def compact(self, first_layer: int = 0) -> None:
        """Merge the layers from `first_layer` onward into one and commit a new version with the same rows."""
        manifest = self.manifest()
        retained_layers = manifest.layers[:first_layer]
        layers_to_merge = manifest.layers[first_layer:]
        if len(layers_to_merge) > 1:
            merged_df = self._merged(manifest.schema, layers_to_merge)
            # A tombstone is needed only while an older layer may still contain its key.
            self._commit(
                manifest._replace(
                    layers=retained_layers
                    + self._write(
                        merged_df
                        if retained_layers
                        else merged_df.filter(f"NOT {TOMBSTONE_COLUMN}")
                    )
                )
            )

    def _scan(self, schema: dict, *layers: Layer) -> DataFrame:
        paths = (self._store.path(layer.folder) for layer in layers)
        return self._store.spark.read.schema(StructType.fromJson(schema)).parquet(
            *paths
        )

    def _merged(self, schema: dict, layers: Sequence[Layer]) -> DataFrame:
        """Return the latest row or tombstone per key. Small key sets are broadcast to avoid shuffling the base layer."""
        if len(layers) < 2:
            return self._scan(schema, *layers)
        base_layer, *delta_layers = layers
        changes_df = stack(
            with_columns(self._scan(schema, layer), _age=str(index))
            for index, layer in enumerate(delta_layers)
        )
        changed_keys_df = select_columns(changes_df, *self._keys)
        if sum(layer.key_bytes for layer in delta_layers) <= BROADCAST_THRESHOLD_BYTES:
            changed_keys_df = F.broadcast(changed_keys_df)
        unchanged_df = null_safe_join(
            self._scan(schema, base_layer), changed_keys_df, self._keys, "anti"
        )
        return unchanged_df.unionByName(
            get_last_per_key(changes_df, self._keys, "_age").drop("_age")
        )

    def _live(self, manifest: Manifest) -> DataFrame:
        return (
            self._merged(manifest.schema, manifest.layers)
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN)
        )

    def _sizes(self, df: DataFrame, *group_columns: str) -> DataFrame:
        key_bytes = f"octet_length(string(struct({column_list(self._keys)}))) + {8 * len(self._keys)}"
        return aggregate_by(
            df, group_columns, rows="count(*)", key_bytes=total(key_bytes)
        )

    def _write(self, df: DataFrame) -> list[Layer]:
        """Write a new layer and return it in a list, or return an empty list if it has no rows."""
        folder = f"layers/{uuid.uuid4().hex}"
        layer = Layer(folder, *self._sizes(self._store.write(folder, df)).first())
        return [layer] if layer.rows else []

    @staticmethod
    def _conformed(
        manifest: Manifest, changes_df: DataFrame, *passthrough_columns: str
    ) -> tuple[dict, DataFrame]:
        """Return the layer schema and the changes cast to that schema."""
        flagged_df = with_columns(
            changes_df,
            **{
                TOMBSTONE_COLUMN: (
                    f"{TOMBSTONE_COLUMN} IS TRUE"
                    if TOMBSTONE_COLUMN in changes_df.columns
                    else "false"
                )
            },
        )
        schema = (
            manifest.schema
            or flagged_df.drop(*passthrough_columns).schema.toNullable().jsonValue()
        )
        columns = (
            F.col(quoted(field.name)).cast(field.dataType)
            for field in StructType.fromJson(schema)
        )
        return schema, flagged_df.select(*columns, *passthrough_columns)

    def _commit(self, manifest: Manifest) -> Manifest:
        return Manifest.of(
            self._store.commits.append(manifest._asdict(), built_on=manifest.version)
        )

    def _add(
        self, manifest: Manifest, changes_df: DataFrame, notes: dict[str, Any]
    ) -> None:
        schema, conformed_df = self._conformed(manifest, changes_df)
        if (new_layers := self._write(conformed_df)) or not manifest.version:
            layers = manifest.layers + new_layers
            self._commit(
                manifest._replace(
                    schema=schema, layers=layers, notes=manifest.notes | notes
                )
            )
            if len(layers) > self._most_layers:
                self.compact(find_compaction_start([layer.rows for layer in layers]))
