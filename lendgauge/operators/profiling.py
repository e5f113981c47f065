"""Completeness, cardinality and duplicate profiling for any table.

Columns are melted into one long table and counted per value. This takes a single shuffle regardless of the
number of columns, and frequent values are pre-aggregated on the map side.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, IntegralType, StructField

from lendgauge.functions.numbers import (
    label_by_upper_bound,
    has_valid_label,
    percent,
    ratio,
    divide_or_zero,
    total,
)
from lendgauge.functions.syntax import (
    array_of,
    case_when,
    column_list,
    literal,
    is_in,
    quoted,
    struct_of,
)
from lendgauge.functions.text import humanise_name
from lendgauge.operators.batches import (
    unpack_array_columns,
    coalesce_batches,
    group_indices_by_key,
)
from lendgauge.operators.features import LEVEL_ORDERS
from lendgauge.operators.frames import (
    with_columns,
    melt,
    melt_segments,
    select_columns,
    combine_by_key,
    union_with_label,
    aggregate_by,
    explode_variants,
)
from lendgauge.operators.ordering import with_running_totals, slice_by_range, top_k
from lendgauge.operators.policy import (
    FLAG_ROLE,
    get_column_roles,
    family_note_expr,
    build_usage_policy,
)
from lendgauge.operators.sketches import (
    MergeableAggregate,
    distinct_count_sketch,
    percentile_sketch,
    aggregate_with_salting,
)
from lendgauge.schema import BORROWER_ID, RECORD_COLUMNS, RECORD_KEY, SOURCE_ROW, TARGET

NUM_EXAMPLES = 5
RARE_LEVEL_THRESHOLD_PCT = 1.0
CELLS_PER_TASK = 2_000_000

_MISSINGNESS_GRADES = {
    "No missingness": 0,
    "Low missingness": 5,
    "Moderate missingness": 20,
    "High missingness": 50,
}
_CARDINALITY_GRADES = {
    "single_value": 1,
    "low_cardinality": 10,
    "medium_cardinality": 50,
    "high_cardinality": 500,
}
_ENCODING_ADVICE = {
    "low_cardinality_one_hot_candidate": 10,
    "medium_cardinality_review_grouping": 50,
}
_APPROX_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_VALUE_COLUMN_TYPES = {"text": "string", "whole": "bigint", "number": "double"}
_VALUE_COLUMN_ARROW_TYPES = {
    "text": pa.string(),
    "whole": pa.int64(),
    "number": pa.float64(),
}


def _select_normalised(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, normalising NaN to null and -0.0 to 0."""
    fractional_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    }
    exprs = {
        name: (
            f"nanvl({quoted(name)} + 0D, NULL)"
            if name in fractional_columns
            else quoted(name)
        )
        for name in columns
    }
    return select_columns(rows, **exprs)


def _get_value_column(field: StructField) -> str:
    is_integral = isinstance(field.dataType, IntegralType)
    return (
        "whole"
        if is_integral
        else "number" if isinstance(field.dataType, FractionalType) else "text"
    )


def melt_typed_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with its `column_name` and its value in `text`, `whole` or `number` by data type."""
    rows = _select_normalised(rows, columns)

    def build_value_struct(field: StructField) -> str:
        exprs = {
            col: quoted(field.name) if col == _get_value_column(field) else "NULL"
            for col in _VALUE_COLUMN_TYPES
        }
        return struct_of(
            {
                col: f"{dtype}({exprs[col]})"
                for col, dtype in _VALUE_COLUMN_TYPES.items()
            }
        )

    melted = melt(
        rows,
        {field.name: build_value_struct(field) for field in rows.schema},
        ("column_name", "cell"),
    )
    return melted.select("column_name", "cell.*")


def _hash_values(values: pa.Array) -> np.ndarray:
    """Return a well-distributed hash of each value that is deterministic across processes."""
    filled = (
        values.cast(pa.binary()).fill_null(b"")
        if pa.types.is_string(values.type)
        else values.fill_null(0)
    )
    return pd.util.hash_array(filled.to_numpy(zero_copy_only=False), categorize=False)


def _compute_partial_counts(
    tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count values per chunk and column, and hash-partition the counts into one block per reduce task."""
    for chunk in coalesce_batches(batches):
        columns = (
            (col, array)
            for col in chunk.column_names
            for array in unpack_array_columns(chunk[col])
        )
        for position, (value_col, array) in enumerate(columns):
            values, counts = array.value_counts().flatten()
            values = values.cast(_VALUE_COLUMN_ARROW_TYPES[value_col])
            task_ids = ((_hash_values(values) + position) % tasks).astype(
                np.min_scalar_type(tasks)
            )
            order = np.argsort(task_ids, kind="stable")
            block_sizes = np.bincount(task_ids)
            active_tasks = np.flatnonzero(block_sizes).astype(np.int32)
            offsets = np.append(0, block_sizes[active_tasks].cumsum())
            arrays = {
                col: pa.nulls(len(active_tasks), pa.list_(dtype))
                for col, dtype in _VALUE_COLUMN_ARROW_TYPES.items()
            }
            arrays[value_col] = pa.ListArray.from_arrays(offsets, values.take(order))
            arrays["copies"] = pa.ListArray.from_arrays(
                offsets, counts.cast(pa.int32()).take(order)
            )
            yield pa.record_batch(
                {
                    "task": active_tasks,
                    "position": np.full(len(active_tasks), position),
                    **arrays,
                }
            )


def _merge_partial_counts(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a task's partial counts into one row per column and value."""
    if not (non_empty_batches := list(filter(len, batches))):
        return
    blocks = pa.Table.from_batches(non_empty_batches).combine_chunks()
    for position, idx in group_indices_by_key(blocks["position"].to_numpy()):
        value_col = next(
            col for col in _VALUE_COLUMN_ARROW_TYPES if blocks[col][idx[0]].is_valid
        )
        values, counts = (
            blocks[name].take(idx).combine_chunks().flatten()
            for name in (value_col, "copies")
        )
        encoded = values.dictionary_encode(null_encoding="encode")
        sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        arrays = {
            col: pa.nulls(len(sums), dtype)
            for col, dtype in _VALUE_COLUMN_ARROW_TYPES.items()
        } | {value_col: encoded.dictionary}
        yield pa.record_batch(
            {
                "column_name": pa.repeat(names[position], len(sums)),
                **arrays,
                "copies": sums,
            }
        )


def value_counts(
    rows: DataFrame, columns: Sequence[str], task_cells: int = CELLS_PER_TASK
) -> DataFrame:
    """Return the frequency (`copies`) of each value in each column, including nulls.

    Partial counts are computed per chunk, then merged using one task per `task_cells` cells of the table, so task
    size stays bounded as the table or its files grow. The counts are shuffled in blocks, because one row per
    count would take several times the space.
    """
    rows = _select_normalised(rows, columns)
    names = {
        col: [field.name for field in rows.schema if _get_value_column(field) == col]
        for col in _VALUE_COLUMN_TYPES
    }
    array_exprs = {
        col: array_of(f"{_VALUE_COLUMN_TYPES[col]}({quoted(name)})" for name in sources)
        for col, sources in names.items()
        if sources
    }
    array_fields = ", ".join(
        f"{col} array<{dtype}>" for col, dtype in _VALUE_COLUMN_TYPES.items()
    )
    schema = ", ".join(
        [
            "column_name string",
            *(f"{col} {dtype}" for col, dtype in _VALUE_COLUMN_TYPES.items()),
            "copies bigint",
        ]
    )
    packed = select_columns(rows, **array_exprs)
    tasks = rows.count() * len(rows.columns) // task_cells + 1
    blocks = packed.mapInArrow(
        partial(_compute_partial_counts, tasks),
        f"task int, position bigint, {array_fields}, copies array<int>",
    )
    counts = blocks.repartitionById(tasks, "task").mapInArrow(
        partial(_merge_partial_counts, list(chain(*names.values()))), schema
    )
    return with_columns(
        counts, present="text IS NOT NULL OR whole IS NOT NULL OR number IS NOT NULL"
    )


def profile_columns(
    rows: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Profile each column's type, role, completeness, exact distinct count and mode, with binary and integer flags."""
    return _build_profile(
        value_counts(rows, columns), get_column_roles(rows, columns, target)
    )


def _build_profile(counts: DataFrame, roles: DataFrame) -> DataFrame:
    stats = aggregate_by(
        counts,
        ["column_name"],
        cells="sum(copies)",
        filled="sum(copies) FILTER (WHERE present)",
        levels="count_if(present)",
        top="min(struct(-copies AS rank, text, whole, number)) FILTER (WHERE present)",
        binary="bool_and(coalesce(whole, number) IN (0, 1))",
        integral="bool_and(abs(number - rint(number)) <= 1e-8 + 1e-5 * abs(rint(number)))",
    )
    missing_expr = "coalesce(cells, 0) - coalesce(filled, 0)"
    return select_columns(
        combine_by_key(["column_name"], roles, stats),
        "column_name",
        "data_type",
        "column_role",
        row_count="coalesce(cells, 0)",
        non_null_count="coalesce(filled, 0)",
        missing_count=missing_expr,
        missing_pct=percent(missing_expr, "cells"),
        unique_values="coalesce(levels, 0)",
        unique_ratio=divide_or_zero("levels", "filled"),
        top_value="coalesce(top.text, string(top.whole))",
        top_number="top.number",
        top_share_pct=percent("-top.rank", "filled"),
        is_binary="data_type != 'string' AND coalesce(binary, true)",
        is_integer_like="data_type != 'string' AND coalesce(integral, true)",
    )


def build_data_dictionary(profile: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Draft a data dictionary from a column profile. Numeric features with only 0 and 1 are flags, regardless of name."""
    is_flag = "column_role = 'numeric_feature' AND is_binary AND unique_values > 0"
    return select_columns(
        with_columns(
            profile, column_role=f"if({is_flag}, {literal(FLAG_ROLE)}, column_role)"
        ),
        *passthrough_columns,
        "column_name",
        "data_type",
        "column_role",
        "missing_pct",
        "unique_values",
        business_name=humanise_name("column_name"),
        governance_note=family_note_expr("column_name"),
    )


def grade_missingness(profile: DataFrame) -> DataFrame:
    """Grade the completeness of each profiled column."""
    severity = label_by_upper_bound(
        "missing_pct", _MISSINGNESS_GRADES, "Severe missingness", None
    )
    return select_columns(
        profile,
        "column_name",
        "missing_count",
        "missing_pct",
        "unique_values",
        severity=severity,
    )


def grade_cardinality(profile: DataFrame) -> DataFrame:
    """Grade the cardinality of each profiled string column and recommend an encoding."""
    return select_columns(
        profile.where("data_type = 'string'"),
        "column_name",
        "missing_count",
        "unique_values",
        "top_value",
        "top_share_pct",
        cardinality_level=label_by_upper_bound(
            "unique_values", _CARDINALITY_GRADES, "very_high_cardinality", None
        ),
        encoding_advice=label_by_upper_bound(
            "unique_values", _ENCODING_ADVICE, "high_cardinality_group_or_exclude", None
        ),
    )


def classify_numeric_columns(profile: DataFrame) -> DataFrame:
    """Classify each profiled numeric column as a flag, target, identifier, ordinal code or measure."""
    type_conditions = {
        "binary_flag": "is_binary",
        "target": "column_role = 'target'",
        "likely_identifier": "is_integer_like AND unique_ratio >= 0.95",
        "low_cardinality_numeric_or_ordinal": "is_integer_like AND unique_values <= 15",
    }
    profile_fields = ("column_name", "non_null_count", "unique_values", "unique_ratio")
    numeric_profile = profile.where("data_type != 'string'")
    return select_columns(
        numeric_profile,
        *profile_fields,
        inferred_type=case_when(type_conditions, "mathematical_numeric"),
    )


def _get_most_frequent_values(counts: DataFrame, num_examples: int) -> DataFrame:
    values = select_columns(
        counts.where("present"),
        "copies",
        feature="column_name",
        example="coalesce(text, string(whole), string(number))",
    )
    top_values = top_k(values, ["feature"], "copies DESC", "example", num_examples)
    return aggregate_by(
        top_values,
        ["feature"],
        example_values="sort_array(collect_list(struct(-copies, example))).example",
    )


def build_feature_policy(
    rows: DataFrame, columns: Sequence[str], example_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each column's usage policy and profile, plus the preprocessing group for baseline features.

    Columns in `example_columns` also get `example_values`, as in `build_feature_catalog`, computed in the same pass.
    """
    counts = value_counts(rows, columns)
    profile = _build_profile(
        counts, get_column_roles(rows, columns, TARGET)
    ).withColumnRenamed("column_name", "feature")
    usage_policy = build_usage_policy(rows.sparkSession, columns)
    group_conditions = {
        None: "NOT in_baseline",
        "ordinal": is_in("feature", LEVEL_ORDERS),
        "nominal": "data_type = 'string'",
        "binary": "is_binary",
    }
    profile_fields = (
        "data_type",
        "non_null_count",
        "missing_count",
        "missing_pct",
        "unique_values",
    )
    combined = combine_by_key(["feature"], usage_policy, profile)
    policy = select_columns(
        combined,
        *usage_policy.columns,
        *profile_fields,
        preprocessing_group=case_when(group_conditions, "continuous"),
    )
    if not example_columns:
        return policy
    examples = _get_most_frequent_values(
        counts.where(is_in("column_name", example_columns)), NUM_EXAMPLES
    )
    return combine_by_key(["feature"], policy, examples)


def build_feature_catalog(
    rows: DataFrame,
    columns: Sequence[str],
    policy: DataFrame,
    num_examples: int = NUM_EXAMPLES,
) -> DataFrame:
    """Filter a `build_feature_policy` result to the given columns and add their most frequent values as examples.

    If the policy already has examples, they are reused and `rows` is not scanned again.
    """
    filtered_policy = policy.where(is_in("feature", columns))
    if "example_values" in policy.columns:
        return filtered_policy
    return combine_by_key(
        ["feature"],
        filtered_policy,
        _get_most_frequent_values(value_counts(rows, columns), num_examples),
    )


def summarise_families(policy: DataFrame) -> DataFrame:
    """Return the feature count and maximum missing percentage for each family and policy."""
    return aggregate_by(
        policy,
        ["feature_family", "policy"],
        feature_count="count(*)",
        max_missing_pct="max(missing_pct)",
    )


def approx_profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns in one pass using mergeable sketches, shuffling only a fixed-size sketch per column and task.

    Distinct counts have a standard error of 0.8 percent; percentiles have a rank error of about 0.02 percent.
    """
    is_not_null = "text IS NOT NULL OR whole IS NOT NULL OR number IS NOT NULL"
    aggregates = {
        "filled": MergeableAggregate("count(*)"),
        "levels": distinct_count_sketch("xxhash64(text, whole, number)", 14),
        "marks": percentile_sketch(
            "number", list(_APPROX_PERCENTILES.values()), 16_384
        ),
    }
    stats = aggregate_with_salting(
        melt_typed_values(rows, columns).where(is_not_null), ["column_name"], aggregates
    )
    return select_columns(
        combine_by_key(["column_name"], get_column_roles(rows, columns), stats),
        "column_name",
        non_null_count="coalesce(filled, 0)",
        approx_unique_values="coalesce(levels, 0)",
        **{name: f"marks[{index}]" for index, name in enumerate(_APPROX_PERCENTILES)},
    )


def _count_duplicates(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str], **conditions: str
) -> DataFrame:
    """Return one row of duplicate and null counts, aggregating first by a 128-bit row hash and then by key."""
    null_flags = [f"int({quoted(name)} IS NULL)" for name in columns]
    hash_input = f"{', '.join(null_flags)}, {column_list(columns)}"
    hashed = select_columns(
        _select_normalised(rows, columns),
        *keys,
        _high=f"xxhash64({hash_input})",
        _low=f"xxhash64(1, {hash_input})",
        _gaps=" + ".join(null_flags),
        **conditions,
    )
    key_counts = aggregate_by(
        aggregate_by(hashed, hashed.columns, _copies="count(*)"),
        keys,
        _rows="sum(_copies)",
        _variants="count(*)",
        _nulls="sum(_copies * _gaps)",
        **{name: f"sum(_copies) FILTER (WHERE {quoted(name)})" for name in conditions},
    )
    return aggregate_by(
        key_counts,
        row_count=total("_rows"),
        missing_cells=total("_nulls"),
        full_duplicate_rows=total("_rows - _variants"),
        complete_keys=f"count_if({' AND '.join(f'{quoted(key)} IS NOT NULL' for key in keys)})",
        repeated_keys=total("_rows - 1"),
        largest_key="coalesce(max(_rows), 0)",
        **{name: total(name) for name in conditions},
    )


def summarise_grain(
    sheet: DataFrame, columns: Sequence[str], borrower_id_col: str = BORROWER_ID
) -> DataFrame:
    """Return a one-row summary of a sheet's size and whether the borrower id is a unique key."""
    return select_columns(
        _count_duplicates(sheet, columns, [borrower_id_col]),
        "row_count",
        column_count=literal(len(columns)),
        unique_id_count="complete_keys",
        duplicate_id_count="repeated_keys",
        max_records_per_id="largest_key",
        missing_value_count="missing_cells",
        full_duplicate_rows="full_duplicate_rows",
        merge_grain="if(repeated_keys > 0, 'use_user_id_plus_record_sequence', 'user_id_unique_in_sheet')",
    )


def audit_table(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = RECORD_KEY,
    target: str = TARGET,
    **conditions: str,
) -> DataFrame:
    """Return one row of reconciliation metrics: row count, missing values, duplicates and default rate.

    Rows matching each of the `conditions` are counted in the same pass.
    """
    label = quoted(target)
    label_conditions = {
        "_bad": f"{label} = 1",
        "_known": has_valid_label(target),
        "_blank": f"{label} IS NULL",
    }
    return select_columns(
        _count_duplicates(rows, columns, keys, **label_conditions, **conditions),
        "row_count",
        "missing_cells",
        "full_duplicate_rows",
        *conditions,
        record_key_duplicate_count="repeated_keys",
        default_rate=ratio("_bad", "_known"),
        target_missing_count="_blank",
        column_count=literal(len(columns)),
    )


def count_missing(
    rows: DataFrame, columns: Sequence[str], **group_exprs: str
) -> DataFrame:
    """Return `row_count` and `missing_count` per group and column, aggregating in one pass and then unpivoting."""
    count_exprs = {
        f"_missing_{index}": f"count_if({quoted(name)} IS NULL)"
        for index, name in enumerate(columns)
    }
    wide_counts = aggregate_by(
        with_columns(rows, **group_exprs),
        list(group_exprs),
        row_count="count(*)",
        **count_exprs,
    )
    entries = (
        {"column_name": literal(name), "missing_count": count_col}
        for name, count_col in zip(columns, count_exprs, strict=True)
    )
    return explode_variants(wide_counts, entries, *group_exprs, "row_count")


def compute_missingness_by_target(
    rows: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """For each column with nulls, compare missing rates by target class and default rates of null and non-null rows."""
    class_counts = aggregate_by(
        count_missing(
            rows.where(has_valid_label(target)),
            columns,
            _defaulted=f"{quoted(target)} = 1",
        ),
        ["column_name"],
        bad="sum(if(_defaulted, row_count, 0))",
        good="sum(if(_defaulted, 0, row_count))",
        bad_gaps="sum(if(_defaulted, missing_count, 0))",
        good_gaps="sum(if(_defaulted, 0, missing_count))",
    )
    return select_columns(
        class_counts.where("bad_gaps + good_gaps > 0"),
        "column_name",
        missing_count_default="bad_gaps",
        missing_count_non_default="good_gaps",
        missing_pct_default=divide_or_zero("100 * bad_gaps", "bad"),
        missing_pct_non_default=divide_or_zero("100 * good_gaps", "good"),
        missing_gap="abs(missing_pct_default - missing_pct_non_default)",
        default_pct_when_missing=percent("bad_gaps", "bad_gaps + good_gaps"),
        default_pct_when_present=percent(
            "bad - bad_gaps", "bad + good - bad_gaps - good_gaps"
        ),
        default_gap="abs(default_pct_when_missing - default_pct_when_present)",
    )


def compute_level_distribution(
    rows: DataFrame,
    columns: Sequence[str],
    target: str = TARGET,
    rare_threshold_pct: float = RARE_LEVEL_THRESHOLD_PCT,
) -> DataFrame:
    """Return the share, default rate (over all its rows), frequency rank and rare flag of each level in each column."""
    level_counts = aggregate_by(
        melt_segments(rows, columns, label=quoted(target)),
        ["segment_column", "segment_value"],
        row_count="count(*)",
        default_count="count_if(label = 1)",
    )
    sort_keys = ["rarity", "segment_value"]
    sliced = slice_by_range(
        with_columns(level_counts, rarity="-row_count", levels="1L"),
        ["segment_column", *sort_keys],
    )
    return select_columns(
        with_running_totals(
            sliced, ["segment_column"], sort_keys, ["levels", "row_count"]
        ),
        column_name="segment_column",
        category_value="segment_value",
        row_count="row_count",
        share_pct=percent("row_count", "row_count_total"),
        default_count="default_count",
        default_rate_pct=percent("default_count", "row_count"),
        frequency_rank="levels_before + 1",
        is_rare=f"share_pct < {literal(rare_threshold_pct)}",
    )


def summarise_sheet_grains(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Run `summarise_grain` on each source sheet and union the results."""
    return union_with_label(
        {
            name: summarise_grain(rows, rows.drop(SOURCE_ROW).columns)
            for name, rows in sheets.items()
        },
        "sheet",
    )


def profile_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_columns` on each source sheet and union the results."""
    return union_with_label(
        {
            name: profile_columns(rows, rows.drop(SOURCE_ROW).columns)
            for name, rows in sheets.items()
        },
        "sheet",
    )


def cleaning_audit(
    raw: DataFrame, cleaned: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return the `audit_table` metrics before and after cleaning."""
    return union_with_label(
        {"raw": audit_table(raw, columns), "cleaned": audit_table(cleaned, columns)},
        "stage",
    )
