"""Tests that approximate aggregates match exact results within their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import estimate_monthly_profile
from shelfcast.operators.sales import estimate_quantity_caps
from shelfcast.plans.demand import approx_quantity_caps
from shelfcast.plans.evaluation import approx_error_quantiles
from shelfcast.plans.ingestion import approx_monthly_profile
from tests.building import make_df
from tests.comparing import run_sql


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate: float, values, quantile: float) -> bool:
    sorted_values = sorted(values)
    min_rank = max(1, math.floor((quantile - 0.001) * len(sorted_values)))
    max_rank = math.ceil((quantile + 0.001) * len(sorted_values))
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_quantity_caps_are_within_rank_error(spark, data_dir):
    quantities_by_sku = (
        run_sql("clean_transactions", data_dir).to_pandas().groupby("sku").quantity
    )
    estimates = approx_quantity_caps(spark, data_dir).collect()
    assert len(estimates) == quantities_by_sku.ngroups
    for row in estimates:
        quantities = quantities_by_sku.get_group(row.sku)
        assert (row.n_lines, row.max_quantity) == (len(quantities), quantities.max())
        assert is_within_rank_error(row.cap, quantities, 0.99)


def test_approx_cap_is_within_rank_error_for_high_cardinality_quantities(spark):
    lines = spark.range(1_000_000).select(
        F.lit("A").alias("sku"), F.col("id").alias("quantity")
    )
    assert is_within_rank_error(
        estimate_quantity_caps(lines).first().cap, range(1_000_000), 0.99
    )


def test_approx_error_quantiles_are_within_rank_error(spark, data_dir):
    errors_by_run = (
        run_sql("export_predictions", data_dir).to_pandas().groupby("run_id").abs_error
    )
    estimates = approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (run_id, pct) for run_id in sorted(errors_by_run.groups) for pct in (50, 90, 99)
    ]
    for row in estimates:
        errors = errors_by_run.get_group(row.run_id)
        assert row.n_rows == len(errors)
        assert is_within_rank_error(row.abs_error, errors, row.pct / 100)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    lines = run_sql("clean_transactions", data_dir).to_pandas()
    monthly_lines = lines.assign(period=lines.invoice_ts.dt.strftime("%Y-%m"))
    lines_by_period = pd.concat([monthly_lines, lines.assign(period="all")]).groupby(
        "period"
    )
    estimates = approx_monthly_profile(spark, data_dir).collect()
    assert len(estimates) == lines_by_period.ngroups
    for period, clean_rows, *approx_counts in estimates:
        period_lines = lines_by_period.get_group(period)
        exact_counts = period_lines[["sku", "invoice_no", "country"]].nunique().tolist()
        assert clean_rows == len(period_lines)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_monthly_profile_is_empty_for_empty_input(spark):
    lines = make_df(
        spark, [], "sku string, invoice_no string, country string, sale_date date"
    )
    assert estimate_monthly_profile(lines).count() == 0
