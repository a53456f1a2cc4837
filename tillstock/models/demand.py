"""Daily demand input for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date

from tillstock.functions.measures import clip_lower, exact_sum
from tillstock.operators.shelf_days import join_daily_sales_and_stock
from tillstock.schemas import STORE_PRODUCT_KEY


def compute_daily_demand(
    sales: DataFrame, inventory: DataFrame, **sales_measures: Column
) -> DataFrame:
    """Join daily sales and stock, adding ``day_no`` and ``demand`` (units net of returns, at least 0).

    Outliers are not capped. The forecast and risk models limit their influence on the fit with
    square-root and log transforms.
    """
    valid_sales = sales.dropna(subset=[*STORE_PRODUCT_KEY, "trans_dt"])
    demand = clip_lower(exact_sum("sales_qty"), 0)
    daily = join_daily_sales_and_stock(
        valid_sales, inventory, demand=demand, **sales_measures
    )
    return daily.withColumn("day_no", unix_date("cal_dt"))
