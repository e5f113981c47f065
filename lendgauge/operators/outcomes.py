"""Current record outcomes, merged from the loan book and later servicing updates.

Both sources are normalised to a common schema of candidate outcomes (*claims*). The merge keeps each record's
highest-priority claim, so it is idempotent and independent of input order and batching.
"""

from pyspark.sql import DataFrame

from lendgauge.functions.numbers import has_valid_label
from lendgauge.functions.syntax import case_when
from lendgauge.operators.cleaning import coerce_numeric_columns
from lendgauge.operators.frames import select_columns, stack
from lendgauge.operators.ordering import get_last_per_key
from lendgauge.schema import (
    BORROWER_ID,
    RECORD_KEY,
    REPAYMENT_COLUMNS,
    ROW_ID,
    RECORD_SEQUENCE,
    TARGET,
)

HAS_RECORD_KEY = f"{BORROWER_ID} IS NOT NULL AND {RECORD_SEQUENCE} IS NOT NULL"
IS_VALID_UPDATE = f"({HAS_RECORD_KEY} AND observed_at IS NOT NULL AND {has_valid_label(TARGET)}) IS TRUE"

_OUTCOME_COLUMNS = (*RECORD_KEY, TARGET, *REPAYMENT_COLUMNS)


def extract_book_outcomes(book_df: DataFrame) -> DataFrame:
    """Extract outcomes from loan book records with a non-null key."""
    valid_df = coerce_numeric_columns(book_df.filter(HAS_RECORD_KEY), REPAYMENT_COLUMNS)
    return select_columns(
        valid_df,
        *_OUTCOME_COLUMNS,
        reported="false",
        as_of="loaded_at",
        claim_id=ROW_ID,
        in_book="true",
    )


def extract_update_outcomes(updates_df: DataFrame) -> DataFrame:
    """Extract outcomes from valid servicing updates."""
    valid_df = coerce_numeric_columns(
        updates_df.filter(IS_VALID_UPDATE), REPAYMENT_COLUMNS
    )
    return select_columns(
        valid_df,
        *_OUTCOME_COLUMNS,
        reported="true",
        as_of="observed_at",
        claim_id="update_id",
        in_book="false",
    )


def merge_claims(*claims: DataFrame) -> DataFrame:
    """Deduplicate to one claim per record, preferring servicing updates over the loan book, then the latest claim."""
    return get_last_per_key(
        stack(claims),
        RECORD_KEY,
        "reported, as_of, claim_id",
        in_book="bool_or(in_book)",
    )


def get_current_outcomes(merged_df: DataFrame) -> DataFrame:
    """Project merged claims to the output schema, adding `change_type` relative to the loan book."""
    change_type = case_when({"kept": "NOT reported", "updated": "in_book"}, "inserted")
    return select_columns(
        merged_df,
        *_OUTCOME_COLUMNS,
        observed_at="if(reported, as_of, NULL)",
        change_type=change_type,
    )
