"""Keys and column types of the warehouse tables.

Most results have a grain of one row per store, product and day or week.
"""

from collections.abc import Mapping

STORE_PRODUCT_KEY = ("store_key", "prod_key")
STORE_PRODUCT_DAY_KEY = (*STORE_PRODUCT_KEY, "cal_dt")
WEEK_KEY = ("yr_num", "wk_num")
MONTH_KEY = ("yr_num", "mnth_num")
FACT_KEY = (*WEEK_KEY, *STORE_PRODUCT_KEY)

MEASURE_TYPE = "decimal(18,2)"

SALE_COLUMNS = {
    "trans_id": "bigint",
    "prod_key": "bigint",
    "store_key": "bigint",
    "trans_dt": "date",
    "trans_time": "int",
    "sales_qty": MEASURE_TYPE,
    "sales_price": MEASURE_TYPE,
    "sales_amt": MEASURE_TYPE,
    "discount": MEASURE_TYPE,
    "sales_cost": MEASURE_TYPE,
    "sales_mgrn": MEASURE_TYPE,
    "ship_cost": MEASURE_TYPE,
}

STOCK_VALUES = {
    "inventory_on_hand_qty": MEASURE_TYPE,
    "inventory_on_order_qty": MEASURE_TYPE,
    "out_of_stock_flg": "int",
    "waste_qty": MEASURE_TYPE,
    "promotion_flg": "int",
    "next_delivery_dt": "date",
}
STOCK_COLUMNS = {
    "cal_dt": "date",
    "store_key": "bigint",
    "prod_key": "bigint",
    **STOCK_VALUES,
}

SALES_SCHEMA = {**SALE_COLUMNS, "loaded_at": "timestamp_ntz"}
INVENTORY_SCHEMA = {**STOCK_COLUMNS, "loaded_at": "timestamp_ntz"}

CALENDAR_SCHEMA = {
    "cal_dt": "date",
    "yr_num": "int",
    "wk_num": "int",
    "qtr_num": "int",
    "mnth_num": "int",
    "day_of_wk_num": "int",
}

STORES_SCHEMA = {
    "store_key": "bigint",
    "store_name": "string",
    "store_type": "string",
    "addr": "string",
    "city": "string",
    "postal_cd": "string",
    "region_name": "string",
    "floor_area": "int",
    "open_dt": "date",
}

PRODUCTS_SCHEMA = {
    "prod_key": "bigint",
    "prod_name": "string",
    "brand_name": "string",
    "category_name": "string",
    "list_price": MEASURE_TYPE,
    "status_name": "string",
    "replaced_by_key": "bigint",
    "prod_desc": "string",
}

PRODUCT_VALUES = {
    "prod_name": "string",
    "category_name": "string",
    "list_price": MEASURE_TYPE,
    "status_name": "string",
}
PRODUCT_SNAPSHOTS_SCHEMA = {
    "prod_key": "bigint",
    "snapshot_dt": "date",
    **PRODUCT_VALUES,
}

LANDING_OBJECTS_SCHEMA = {"object_key": "string", "modified_at": "timestamp_ntz"}
LANDING_LINES_SCHEMA = {
    "piece_id": "bigint",
    "line_no": "int",
    "file_name": "string",
    "line_text": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def with_text_keys(columns: Mapping[str, str]) -> dict[str, str]:
    """Return the schema with string key columns, so ``01``, ``1`` and ``A1`` remain distinct."""
    key_columns = ("trans_id", *FACT_KEY)
    return {
        name: "string" if name in key_columns else data_type
        for name, data_type in columns.items()
    }
