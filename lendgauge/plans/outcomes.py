"""Incremental upserts of record outcomes from servicing reports."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators.outcomes import (
    IS_VALID_UPDATE,
    extract_book_outcomes,
    get_current_outcomes,
    merge_claims,
    extract_update_outcomes,
)
from lendgauge.schema import RECORD_KEY
from lendgauge.sources.keyed_table import KeyedTable
from lendgauge.sources.store import Store
from lendgauge.sources.tables import (
    LOAN_BOOK,
    OUTCOME_UPDATES,
    read_table,
    compute_table_fingerprint,
)

OUTCOMES = "outcomes"


def merge_into(store: Store, outcomes: DataFrame) -> DataFrame:
    """Upsert reported outcomes into the stored table. Idempotent: merging the same rows again rewrites nothing."""
    table = KeyedTable(store, OUTCOMES, RECORD_KEY)
    table.upsert(merge_claims(outcomes), merge_claims)
    return table.read()


def upsert_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert outcomes from the loan book and servicing reports, and quarantine invalid reports.

    Subsequent runs re-read the loan book only if its files have changed.
    """
    store = Store(spark, output_dir, OUTCOMES)
    book_fingerprint = compute_table_fingerprint(spark, data_dir, LOAN_BOOK)
    if store.find_json("merged_book") != book_fingerprint:
        merge_into(store, extract_book_outcomes(read_table(spark, data_dir, LOAN_BOOK)))
        store.write_json("merged_book", book_fingerprint)
    updates = read_table(spark, data_dir, OUTCOME_UPDATES)
    store.write("quarantine", updates.filter(f"NOT ({IS_VALID_UPDATE})"))
    return get_current_outcomes(merge_into(store, extract_update_outcomes(updates)))
