"""Compare approximate aggregations with exact results."""

import math

import pytest

from tests.comparison import run_reference_sql
from tillstock.sales.queries import approx_distinct_baskets
from tillstock.stock.cover import QUANTILES
from tillstock.stock.queries import approx_supply_quantiles


@pytest.fixture(params=["hostile_dir", "large_sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_rows_by_key(estimated, exact, *key_cols):
    """Return (estimated, exact) row pairs, asserting that both tables have the same keys."""
    estimated_by_key, exact_by_key = (
        {tuple(row[name] for name in key_cols): row for row in table.to_pylist()}
        for table in (estimated, exact)
    )
    assert (
        estimated_by_key.keys() == exact_by_key.keys()
        and len(estimated_by_key) == estimated.num_rows
    )
    return [(estimated_by_key[key], exact_by_key[key]) for key in exact_by_key]


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimated = approx_distinct_baskets(spark, folder).toArrow()
    exact = run_reference_sql("exact_distinct_baskets", folder)
    assert estimated.column_names == exact.column_names
    for actual, expected in pair_rows_by_key(estimated, exact, *exact.column_names[:4]):
        assert actual["line_count"] == expected["line_count"]
        for count_col in ("receipts", "products_sold"):
            assert actual[count_col] == pytest.approx(
                expected[count_col], rel=0.05, abs=2
            )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    estimated = approx_supply_quantiles(spark, folder).toArrow()
    exact = run_reference_sql("sorted_supplies", folder)
    for actual, expected in pair_rows_by_key(
        estimated, exact, "yr_num", "wk_num", "category_name"
    ):
        supplies = expected["supplies"]
        assert actual["shelves"] == len(supplies)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(supplies)), 1)
            max_rank = math.ceil((quantile + 0.01) * len(supplies))
            assert supplies[min_rank - 1] <= actual[name] <= supplies[max_rank - 1]
