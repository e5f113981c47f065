"""Edge-case tests on small synthetic tables with ties, nulls, constant columns and duplicates."""

import math
import shutil
from datetime import datetime
from itertools import cycle

import pytest
from lendgauge.operators.cleaning import clean
from tests.support import make_loan_book, make_scores_df

EDGE_CASE_VALUES = {
    "user_id": [1, 1, None, 2, 1, 3, 4],
    "amount": [
        10_000.0,
        -0.0,
        math.nan,
        25_000.0,
        math.inf,
        -5.0,
        None,
        10_000.0,
        0.5,
        70.0,
        71.0,
    ],
    "interest_rate": [12.0],
    "tenure_years": [1, 3, 3, None, 7],
    "total_income_pa": [
        0.0,
        -0.0,
        50_000.0,
        -math.inf,
        20_000.0,
        -3.0,
        1e5,
        2e5,
        3e5,
        4e5,
        5e5,
        6e5,
        7e5,
    ],
    "delinq_2yrs": [0, 0, 5, -1],
    "total_payment": [0.1],
    "loan_category": [
        "Missing",
        None,
        "Other",
        " n/a ",
        "\N{NO-BREAK SPACE}Boat\t",
        "it's ${x}\\",
    ],
    "home": ["RENT", "other"],
    "gender": ["non-BINARY", "o'neil  x2y", "\N{LATIN SMALL LETTER E WITH ACUTE}lan"],
    "defaulter": [0, 1, 0, None, 2, 0, 1, 0, -1],
    "split": [
        "train",
        "train",
        "validation",
        None,
        "train",
        "Train",
        "validation",
        "train",
    ],
    "reported_at": [datetime(2025, 1, 31, 23, 59), None, datetime(2025, 2, 1)],
}

EDGE_CASE_JOBS = """quality_flags cleaning_audit missingness_summary numeric_profile outlier_review category_distribution
    quality_by_target quantile_risk_profile pricing_bands borrower_concentration pearson_pairs spearman_pairs
    category_association impute_winsorize_scale one_hot_encode split_drift_report model_ranking lift_table
    calibration_table score_deciles threshold_grid threshold_shortlist policy_options""".split()


def write_tables(data_dir, book, scores):
    book.write.parquet(str(data_dir / "loan_book.parquet"))
    scores.write.parquet(str(data_dir / "model_scores.parquet"))
    return str(data_dir)


def make_edge_case_tables(spark):
    values = {name: cycle(choices) for name, choices in EDGE_CASE_VALUES.items()}
    book = make_loan_book(
        spark,
        [{name: next(choices) for name, choices in values.items()} for _ in range(420)],
    )
    probabilities = cycle(
        [
            0.0,
            -0.0,
            0.5,
            1.0,
            0.29,
            0.56,
            math.nextafter(0.57, 0),
            math.nan,
            None,
            1.5,
            0.005,
        ]
    )
    scores = [
        (
            n,
            "edges",
            "test" if n % 4 == 0 else "validation",
            n % 3 % 2,
            next(probabilities),
        )
        for n in range(300)
    ]
    scores += [(1000, "copies", "validation", 1, 0.7)] * 40 + [
        (1001 + n, "copies", "validation", 0, 0.7) for n in range(7)
    ]
    scores += [
        (2000, "alone", "validation", 0, 1.0),
        (2001, None, "validation", 1, 0.2),
        (2002, "edges", "test", 9, 0.2),
    ]
    scores += [(3000 + n, "three", "validation", 1, 0.001 * n) for n in range(3)]
    return book, make_scores_df(spark, scores)


def test_dirty_record_is_cleaned_and_flagged(spark):
    dirty_record = {
        "amount": -0.0,
        "total_income_pa": math.nan,
        "industry": "\N{IDEOGRAPHIC SPACE}0 ",
        "employment_type": "Self - Employeed",
        "home": " None",
        "gender": "non-BINARY",
        "married": "TRUE",
        "social_profile": "y,n",
        "is_verified": "VERIFIED",
    }
    row = clean(make_loan_book(spark, [dirty_record])).first()
    expected = [
        None,
        None,
        "Unknown",
        "Self-Employed",
        None,
        "Non-Binary",
        "Yes",
        "Unknown",
        "VERIFIED",
    ]
    assert [row[name] for name in dirty_record] == expected
    assert (
        row.amount_missing_raw_flag,
        row.amount_non_positive_flag,
        row.amount_missing_flag,
    ) == (0, 1, 1)
    assert (row.core_data_quality_issue_count, row.broad_data_quality_issue_count) == (
        1,
        2,
    )
