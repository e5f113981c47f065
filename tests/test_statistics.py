"""Compare statistical tests and approximate aggregates with reference implementations in pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from lendgauge.operators.policy import MODEL_FEATURES
from lendgauge.plans.statistics import review_statistics
from lendgauge.reports import features, portfolio, quality, stability, statistics
from lendgauge.schema import CLEANED_COLUMNS, MEASURE_COLUMNS
from tests.support import index_by_key, load_pandas_book, same

pytestmark = pytest.mark.background


def integrate_tail(log_density, start, length):
    """Integrate a density over [start, start + length] using composite Gauss-Legendre quadrature."""
    points, weights = np.polynomial.legendre.leggauss(20)
    edges = np.linspace(start, start + length, 400)
    half_width = (edges[1] - edges[0]) / 2
    p = float(
        (
            np.exp(log_density(edges[:-1, None] + half_width * (points + 1))) @ weights
        ).sum()
        * half_width
    )
    return p if p >= 1e-300 else 0.0


def chi_square_p_value(statistic, dof):
    log_scale = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    return integrate_tail(
        lambda x: log_scale + (dof - 1) * np.log(x) - x**2 / 2, math.sqrt(statistic), 60
    )


def student_t_p_value(t, dof):
    log_scale = (
        math.log(2)
        + math.lgamma((dof + 1) / 2)
        - math.lgamma(dof / 2)
        - math.log(dof * math.pi) / 2
    )
    return integrate_tail(
        lambda x: log_scale - (dof + 1) / 2 * np.log1p(x**2 / dof), abs(t), 100
    )


def classes(book, feature):
    return (book.loc[book.defaulter == label, feature].dropna() for label in (1, 0))


def reference_chi_square(book, feature, corrected=True):
    book = book[book.defaulter.isin([0, 1])]
    observed = pd.crosstab(
        book[feature]
        .astype(object)
        .where(book[feature].notna(), "Missing")
        .astype(str),
        book.defaulter,
    )
    expected = np.outer(observed.sum(axis=1), observed.sum()) / len(book)
    deviations = np.maximum(
        abs(observed.to_numpy() - expected) - 0.5 * (corrected and len(observed) == 2),
        0,
    )
    statistic = (deviations**2 / expected).sum()
    return (
        statistic,
        math.sqrt(statistic / len(book)),
        100 * observed[1] / observed.sum(axis=1),
    )


def reference_mann_whitney(bad, good):
    u = (np.sign(bad.to_numpy()[:, None] - good.to_numpy()) + 1).sum() / 2
    n = len(bad) + len(good)
    num_pairs = len(bad) * len(good)
    tie_counts = pd.concat([bad, good]).value_counts()
    std_dev = math.sqrt(
        num_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    p = min(math.erfc((abs(u - num_pairs / 2) - 0.5) / std_dev / math.sqrt(2)), 1)
    return u, p if p >= 1e-300 else 0.0


def cohens_d(bad, good):
    return (bad.mean() - good.mean()) / math.sqrt((bad.var() + good.var()) / 2)


def approx_p_value(p):
    return pytest.approx(p, rel=1e-6, abs=0)


def test_variance_inflation(spark, data_dir):
    result_df = statistics.variance_inflation(spark, data_dir)
    book = load_pandas_book(data_dir)
    complete_cases = book[list(MEASURE_COLUMNS)].dropna()
    actual = index_by_key(result_df, "feature")
    normalized = complete_cases / np.sqrt((complete_cases**2).sum())
    for feature in MEASURE_COLUMNS:
        (residual,) = np.linalg.lstsq(
            normalized.drop(columns=feature), normalized[feature]
        )[1]
        assert actual[feature][1:] == (
            len(complete_cases),
            pytest.approx(1 / residual, rel=1e-6),
        )


def test_mean_difference_tests(spark, data_dir):
    result_df = statistics.mean_difference_tests(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "feature")
    for feature in MEASURE_COLUMNS:
        (bad, good), row = classes(book, feature), actual[feature]
        a = bad.var() / len(bad)
        b = good.var() / len(good)
        n = len(bad) + len(good)
        t = (bad.mean() - good.mean()) / math.sqrt(a + b)
        r = np.corrcoef([*bad, *good], [1] * len(bad) + [0] * len(good))[0, 1]
        assert same(row[1:6], (len(bad), len(good), bad.mean(), good.mean(), t))
        assert same((row.cohens_d, row.point_biserial_r), (cohens_d(bad, good), r))
        assert row.welch_p == approx_p_value(
            student_t_p_value(
                t, (a + b) ** 2 / (a**2 / (len(bad) - 1) + b**2 / (len(good) - 1))
            )
        )
        assert row.point_biserial_p == approx_p_value(
            student_t_p_value(r * math.sqrt((n - 2) / (1 - r**2)), n - 2)
        )


def test_rank_sum_tests(spark, data_dir):
    result_df = statistics.rank_sum_tests(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "feature")
    for feature in MEASURE_COLUMNS:
        bad, good = classes(book, feature)
        u, p = reference_mann_whitney(bad, good)
        assert same(
            actual[feature][1:6], (len(bad), len(good), bad.median(), good.median(), u)
        )
        assert actual[feature].p_value == approx_p_value(p)


def test_univariate_screening(spark, data_dir):
    result_df = statistics.univariate_screening(spark, data_dir)
    book = load_pandas_book(data_dir)
    train = book[(book.split == "train") & book.defaulter.isin([0, 1])]
    actual = index_by_key(result_df, "feature")
    assert len(actual) == len(MODEL_FEATURES) == 41
    for feature, row in actual.items():
        is_categorical = train[feature].dtype == object
        if is_categorical or train[feature].dropna().isin([0, 1]).all():
            _, effect_size, rates = reference_chi_square(
                train, feature, corrected=False
            )
            p = chi_square_p_value(
                reference_chi_square(train, feature)[0], len(rates) - 1
            )
            expected = (
                ("categorical", effect_size, p, rates.idxmax())
                if is_categorical
                else ("binary", effect_size, p, None)
            )
        else:
            effect_size, (_, p) = cohens_d(
                *classes(train, feature)
            ), reference_mann_whitney(*classes(train, feature))
            expected = ("numeric", effect_size, p, None)
        assert same(row[1:5], expected)
        assert row.signal == (
            "stronger"
            if abs(effect_size) >= 0.1
            else "modest" if abs(effect_size) >= 0.03 else "weak"
        )


def test_ks_split_stability(spark, data_dir):
    result_df = stability.ks_split_stability(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "feature", "split")
    assert len(actual) == 2 * len(MEASURE_COLUMNS)
    for (feature, split), row in actual.items():
        samples = train, holdout = [
            np.sort(book.loc[book.split == name, feature].dropna())
            for name in ("train", split)
        ]
        ecdfs = [
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        ]
        ks_statistic = abs(ecdfs[0] - ecdfs[1]).max()
        scaled_ks = ks_statistic * math.sqrt(
            len(train) * len(holdout) / (len(train) + len(holdout))
        )
        p = 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * (k * scaled_ks) ** 2)
            for k in range(1, 2000)
        )
        bin_edges = np.unique(
            np.interp(
                (len(train) - 1) * np.arange(11) / 10, np.arange(len(train)), train
            )
        )
        bin_counts = (
            pd.cut(sample, bin_edges, include_lowest=True, precision=15).value_counts()
            for sample in samples
        )
        train_share, holdout_share = (
            (count / count.sum()).replace(0, 1e-4) for count in bin_counts
        )
        psi = (
            ((holdout_share - train_share) * np.log(holdout_share / train_share)).sum()
            if len(bin_edges) > 2
            else None
        )
        assert same(
            row[2:],
            (
                len(train),
                len(holdout),
                train.mean(),
                holdout.mean(),
                ks_statistic,
                p,
                psi,
            ),
        )


def test_review_statistics(spark, data_dir):
    result_df = review_statistics(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "area")
    labelled = book[book.defaulter.isin([0, 1])]
    pairwise_corr = (
        book[sorted(MEASURE_COLUMNS)]
        .corr()
        .abs()
        .where(np.triu(np.ones((11, 11), bool), 1))
        .stack()
    )
    target_corr = labelled[list(MEASURE_COLUMNS)].corrwith(labelled.defaulter).abs()
    assert same(
        actual["Multicollinearity"][1:], (*pairwise_corr.idxmax(), pairwise_corr.max())
    )
    assert same(
        actual["Numeric association"][1:],
        (target_corr.idxmax(), None, target_corr.max()),
    )
    assert {"Segment risk", "Outliers", "Categorical association"} < set(actual)


def test_feature_catalog(spark, data_dir):
    result_df = features.feature_catalog(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "feature")
    assert set(actual) == set(MODEL_FEATURES)
    for name, row in actual.items():
        assert (row.missing_count, row.unique_values) == (
            book[name].isna().sum(),
            book[name].nunique(),
        )
        assert len(row.example_values) == min(row.unique_values, 5)
    assert actual["home"].example_values == book.home.value_counts().index[:5].tolist()
    assert (actual["home"].feature_family, actual["amount"].feature_family) == (
        "housing",
        "debt_burden",
    )


def test_column_role_summary(spark, data_dir):
    result_df = quality.column_role_summary(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "column_name")
    for name, row in actual.items():
        assert same(
            (row.missing_pct, row.unique_values),
            (100 * book[name].isna().mean(), book[name].nunique()),
        )
    roles = [
        actual[name].column_role
        for name in ("record_sequence", "home", "amount_missing_flag", "industry")
    ]
    assert roles == [
        "identifier",
        "sensitive_or_proxy_review",
        "binary_flag_or_quality_signal",
        "categorical_feature",
    ]


def is_approx_quantile(value, values, quantile, tolerance):
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    rank_tolerance = tolerance * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def test_approx_column_profile(spark, data_dir):
    result_df = quality.approx_column_profile(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "column_name")
    assert set(actual) == set(CLEANED_COLUMNS)
    assert sum(row.p50 is not None for row in actual.values()) == 7
    for name, row in actual.items():
        values = book[name].dropna()
        assert row.non_null_count == len(values)
        assert row.approx_unique_values == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        if row.p50 is not None:
            assert all(
                is_approx_quantile(*args, tolerance=0.001)
                for args in zip(row[3:], [values] * 5, (0.01, 0.25, 0.5, 0.75, 0.99))
            )


def test_approx_segment_medians(spark, data_dir):
    result_df = portfolio.approx_segment_medians(spark, data_dir)
    book = load_pandas_book(data_dir)
    actual = index_by_key(result_df, "segment_column", "segment_value")
    for name in ("industry", "role", "pincode"):
        for level, segment in book.groupby(book[name].fillna("Missing")):
            row = actual.pop((name, level))
            assert same(
                row[2:5],
                (len(segment), (segment.defaulter == 1).sum(), segment.amount.sum()),
            )
            assert row.approx_borrowers == pytest.approx(
                segment.user_id.nunique(), rel=0.05, abs=3
            )
            for median, values in zip(
                row[6:], (segment.amount.dropna(), segment.total_income_pa.dropna())
            ):
                assert (
                    median is None
                    if values.empty
                    else is_approx_quantile(median, values, 0.5, 0.01)
                )
    assert not actual
