"""Reports on the source sheets, before they are joined."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators.merging import merge_fanout
from lendgauge.operators.profiling import summarise_sheet_grains, profile_sheets
from lendgauge.sources.sheets import read_sheets


def sheet_grain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's size, missing values and duplicates, and whether borrower ID alone is a safe join key."""
    return summarise_sheet_grains(read_sheets(spark, data_dir))


def sheet_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the governance role, completeness, distinct count and most frequent value of each raw sheet column."""
    return profile_sheets(read_sheets(spark, data_dir)).drop(
        "data_type", "non_null_count", "is_binary", "is_integer_like"
    )


def merge_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row fan-out and default rate distortion that joining on borrower ID alone would cause."""
    return merge_fanout(list(read_sheets(spark, data_dir).values()))
