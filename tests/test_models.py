"""Tests for the models, using the latest year as a holdout set. The injected reporting errors are synthetic."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendloom.models.beneficiaries import estimate_beneficiaries
from spendloom.models.forecast import forecast_latest_year
from spendloom.models.outlier_flag import score_latest_flags
from spendloom.models.premium import estimate_price_premiums
from spendloom.models.price_paths import cluster_price_paths
from spendloom.models.suspicious import score_records
from spendloom.operators.reshape import to_typed_long_rows
from spendloom.plans.figures import price_histories
from spendloom.schema import CELLS, GROWTH_FIELDS, PRODUCT_YEAR, YEARS
from spendloom.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.samples import frame, published, record


@pytest.fixture(scope="module")
def records(spark, generated_tables):
    return read_table(spark, generated_tables, "source_records")


@pytest.fixture(scope="module")
def odd_records(spark, odd_tables):
    return read_table(spark, odd_tables, "source_records")


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("row_offset").sort_index()


def overwrite_columns(df, columns):
    return df.withColumns(dict.fromkeys(columns, F.lit("1")))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def median_log_error(estimate: pd.Series, actual: pd.Series) -> float:
    return np.log(estimate / actual).abs().median()


def test_flag_scores_rank_holdout_flags_without_leakage(records):
    scored = as_pandas(score_latest_flags(records))
    labeled = scored.dropna()
    assert (
        area_under_curve(labeled["score"], labeled["actual_flag"].astype(bool)) > 0.85
    )
    assert labeled["score"].mean() == pytest.approx(
        labeled["actual_flag"].mean(), abs=0.02
    )
    assert as_pandas(
        score_latest_flags(overwrite_columns(records, ["outlier_flag_2022"]))
    )["score"].equals(scored["score"])


def test_every_record_gets_a_flag_score(spark, odd_records):
    unflagged_df = frame(
        spark,
        "source_records",
        [record(row_offset=0, outlier_flag_2018="0"), {"row_offset": 1}],
    )
    for df in (odd_records, unflagged_df):
        scores = as_pandas(score_latest_flags(df))["score"]
        assert len(scores) == df.count() and scores.between(0, 1).all()


def test_forecasts_beat_naive_baseline_without_leakage(records):
    forecasts = as_pandas(forecast_latest_year(records))
    baseline_error = median_log_error(
        forecasts["last_spending"], forecasts["actual_spending"]
    )
    assert (
        median_log_error(forecasts["forecast_spending"], forecasts["actual_spending"])
        < 0.65 * baseline_error
    )

    holdout_columns = [column for column in CELLS if column.endswith("2022")] + [
        field.cell for field in GROWTH_FIELDS
    ]
    masked_forecasts = as_pandas(
        forecast_latest_year(overwrite_columns(records, holdout_columns))
    )
    assert masked_forecasts["forecast_spending"].equals(forecasts["forecast_spending"])


def test_every_record_with_recent_spending_gets_a_forecast(spark, odd_records):
    extreme_records = [
        record(row_offset=0, tot_spndng_2020="1e-40", tot_spndng_2021="3e38")
    ]
    for df in (odd_records, frame(spark, "source_records", extreme_records)):
        last_spending = as_pandas(to_typed_long_rows(df).where("year = '2021'"))[
            "total_spending"
        ]
        forecasts = as_pandas(forecast_latest_year(df))["forecast_spending"]
        assert forecasts.index.equals(
            last_spending.index[np.isfinite(last_spending) & (last_spending > 0)]
        )
        assert (np.isfinite(forecasts) & (forecasts > 0)).all()


def test_beneficiary_estimates_beat_global_ratio_baseline_without_leakage(records):
    valid_df = to_typed_long_rows(records).where(
        "total_claims > 0 AND total_beneficiaries > 0"
    )
    training_data = as_pandas(valid_df.where("year < '2022'"))
    global_ratio = (
        training_data["total_beneficiaries"] / training_data["total_claims"]
    ).median()
    estimates = as_pandas(estimate_beneficiaries(records))
    baseline_error = median_log_error(
        global_ratio * estimates["total_claims"], estimates["actual_beneficiaries"]
    )
    assert (
        median_log_error(
            estimates["estimated_beneficiaries"], estimates["actual_beneficiaries"]
        )
        < 0.3 * baseline_error
    )

    masked_estimates = as_pandas(
        estimate_beneficiaries(
            overwrite_columns(records, ["tot_benes_2022", "avg_spnd_per_bene_2022"])
        )
    )
    assert masked_estimates["estimated_beneficiaries"].equals(
        estimates["estimated_beneficiaries"]
    )


def test_beneficiary_estimates_use_fallbacks_and_are_capped_at_claim_count(spark):
    def make_record(offset, generic_name, claims, beneficiaries):
        fields = {
            "tot_clms_2019": "100",
            "tot_benes_2019": beneficiaries,
            "tot_clms_2022": claims,
        }
        return record(row_offset=offset, gnrc_name=generic_name, **fields)

    rows = [
        make_record(0, None, "1000", "10"),
        make_record(1, None, "500", ""),
        make_record(2, "Other", "50", "1000"),
        make_record(3, "Rare", "2", "10"),
        make_record(4, "New", "1000", "0"),
        make_record(5, "New", "0", ""),
    ]
    estimates = as_pandas(estimate_beneficiaries(frame(spark, "source_records", rows)))[
        "estimated_beneficiaries"
    ]
    assert estimates.tolist() == pytest.approx(
        [100, 50, 50, 1, 1000 * 0.1 ** (1 / 3)], rel=1e-5
    )


def record_with_prices(offset, *prices):
    return record(
        row_offset=offset,
        **{f"avg_spnd_per_dsg_unt_wghtd_{y}": str(p) for y, p in zip(YEARS, prices)},
    )


def records_with_growth_rates(spark, rates):
    return frame(
        spark,
        "source_records",
        [
            record_with_prices(offset, *(1 + rate) ** np.arange(5))
            for offset, rate in enumerate(rates)
        ],
    )


@pytest.fixture
def three_close_paths(spark):
    return records_with_growth_rates(
        spark,
        np.tile([-0.015, 0, 0.015], 500)
        + np.random.default_rng(0).normal(0, 1e-5, 1500),
    )


@pytest.fixture
def tight_paths_and_a_few_far(spark):
    inlier_rates = np.tile([-0.004, 0.004], 2000) + np.random.default_rng(1).normal(
        0, 1e-4, 4000
    )
    return records_with_growth_rates(spark, [*inlier_rates, 0.3, 0.3, -0.2])


@pytest.mark.parametrize(
    "source, clusters, unexplained",
    [
        ("records", 5, 0.1),
        ("odd_records", 5, 0.5),
        ("three_close_paths", 3, 1e-5),
        ("tight_paths_and_a_few_far", 5, 1e-3),
    ],
)
def test_clusters_explain_price_path_variance(request, source, clusters, unexplained):
    df = request.getfixturevalue(source)
    prices = (
        as_pandas(to_typed_long_rows(df))
        .pivot(columns="year", values="avg_spend_per_dosage_unit")
        .astype(float)
    )
    prices = prices[(np.isfinite(prices) & (prices > 0)).all(axis=1)]
    paths = np.log(prices[list(YEARS[1:])].div(prices[YEARS[0]], axis=0)).clip(
        -1.5, 1.5
    )
    assignments = as_pandas(cluster_price_paths(df))

    assert assignments.index.equals(paths.index) and set(
        assignments["cluster_id"]
    ) == set(range(clusters))
    distances = np.linalg.norm(
        paths - paths.groupby(assignments["cluster_id"]).transform("mean"), axis=1
    )
    assert assignments["distance"].tolist() == pytest.approx(distances)
    assert (distances**2).sum() < unexplained * (
        (paths - paths.mean()) ** 2
    ).to_numpy().sum()


def test_identical_price_paths_share_a_cluster(spark):
    rows = [
        record_with_prices(0, 1, 1, 1, 1, 1),
        record_with_prices(1, 7, 7, 7, 7, 7),
        record_with_prices(2, 1, 9, 9, 9, 9),
        record_with_prices(3, 2, 90, 80, 70, 60),
    ]
    assignments_df = cluster_price_paths(frame(spark, "source_records", rows))
    assert_same_rows(
        assignments_df, [(0, 0, 0.0), (1, 0, 0.0), (2, 1, 0.0), (3, 1, 0.0)]
    )


def max_spending_offsets(df) -> set[int]:
    """Return the offsets of the highest-spending records for each product-year with conflicting spending values."""
    sort_keys_by_product_year = defaultdict(dict)
    for row in to_typed_long_rows(df).where("total_spending IS NOT NULL").collect():
        key = tuple(row[name] for name in PRODUCT_YEAR)
        spending = row["total_spending"]
        sort_keys_by_product_year[key][row["row_offset"]] = (
            (1,) if np.isnan(spending) else (0, spending)
        )
    conflicts = [
        (group, max(group.values()))
        for group in sort_keys_by_product_year.values()
        if len(set(group.values())) > 1
    ]
    return {
        offset
        for group, max_key in conflicts
        for offset, sort_key in group.items()
        if sort_key == max_key
    }


def test_reporting_errors_score_high_and_would_win_the_merge(records):
    spending = F.col("tot_spndng_2020").try_cast("double")
    valid_df = (
        records.where(spending.between(1, 1e9) & (F.col("mftr_name") == "Overall"))
        .orderBy("row_offset")
        .limit(20)
    )
    inflated_spending = (1000 * spending).cast("string")
    anomalies_df = valid_df.withColumns(
        {"row_offset": -1 - F.col("row_offset"), "tot_spndng_2020": inflated_spending}
    )
    scored = as_pandas(score_records(records.union(anomalies_df)))

    is_anomaly = pd.Series(scored.index < 0, scored.index)
    assert area_under_curve(scored["score"], is_anomaly) > 0.97
    assert scored["wins_merge"][is_anomaly].all()
    assert set(scored.index[scored["wins_merge"]]) == max_spending_offsets(
        records.union(anomalies_df)
    )


def test_every_record_gets_an_anomaly_score(odd_records, as_if_huge):
    scored = as_pandas(score_records(odd_records))
    assert len(scored) == odd_records.count() and np.isfinite(scored["score"]).all()
    assert ((scored["score"] > 0) == scored["main_reason"].notna()).all()
    assert set(scored.index[scored["wins_merge"]]) == max_spending_offsets(odd_records)


def test_premiums_match_with_and_without_broadcast(spark, either_size):
    def make_sale(brand, manufacturer, price):
        return published(
            brand, price, manufacturer_name=manufacturer, total_dosage_units=1
        )

    sales = [
        make_sale("A", "Dear", 8.0),
        make_sale("A", None, 2.0),
        make_sale(None, "Dear", 4.0),
        make_sale(None, None, 1.0),
    ]
    prices_df = price_histories(
        frame(spark, "published_spending", [*sales, make_sale("C", "Alone", 9.0)])
    )
    expected = [("Dear", 2, 2 ** (2 / 3)), (None, 2, 2 ** (-2 / 3)), ("Alone", 1, 1.0)]
    assert_same_rows(estimate_price_premiums(prices_df, passes=2), expected)
