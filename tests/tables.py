"""Helpers for building small typed test tables from plain Python rows."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstock import schemas

TABLES = {
    "pos_sales": schemas.SALES_SCHEMA,
    "store_inventory": schemas.INVENTORY_SCHEMA,
    "fiscal_calendar": schemas.CALENDAR_SCHEMA,
    "stores": schemas.STORES_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "product_snapshots": schemas.PRODUCT_SNAPSHOTS_SCHEMA,
    "landing_objects": schemas.LANDING_OBJECTS_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MEASURE_TYPE: pa.decimal128(18, 2),
}


def make_arrow_table(rows: Sequence[Mapping], schema: Mapping[str, str]) -> pa.Table:
    """Build a typed Arrow table. Missing columns are null, and measures may be plain numbers."""

    def coerce_value(row: Mapping, name: str) -> object:
        value = row.get(name)
        is_measure = value is not None and schema[name] == schemas.MEASURE_TYPE
        return round(Decimal(str(value)), 2) if is_measure else value

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row, name) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in schema.items()
        }
    )


def write_warehouse(warehouse_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all eight warehouse tables as Parquet. Omitted tables are written empty."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def make_sale(
    day: date | None, qty: float | None, amt: float | None = None, **overrides: object
) -> dict:
    """Build a sales row, defaulting to product 1 in store 1."""
    fields = {"trans_id": 1, "trans_dt": day, "sales_qty": qty, "sales_amt": amt}
    return {"store_key": 1, "prod_key": 1, **fields, **overrides}


def stock(
    day: date, on_hand: float | None, flag: int | None = 0, **overrides: object
) -> dict:
    """Build an inventory row, defaulting to product 1 in store 1."""
    fields = {"cal_dt": day, "inventory_on_hand_qty": on_hand, "out_of_stock_flg": flag}
    return {"store_key": 1, "prod_key": 1, **fields, **overrides}


def make_calendar_rows(days: Sequence[date]) -> list[dict]:
    """Build calendar rows using ISO weeks, assigning each week to the month of its Thursday."""
    rows = []
    for day in days:
        year, week, weekday = day.isocalendar()
        month = date.fromisocalendar(year, week, 4).month
        values = (day, year, week, (month + 2) // 3, month, weekday)
        rows.append(dict(zip(schemas.CALENDAR_SCHEMA, values)))
    return rows
