"""Generate a small adversarial warehouse in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted file contents.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.tables import make_calendar_rows, write_warehouse
from tillstock import schemas
from tillstock.landing.folder import NIGHTLY_TABLES

DAYS = [date(2020, 11, 16) + timedelta(offset) for offset in range(82)]
DAYS_MISSING_FROM_CALENDAR = {date(2020, 12, 9), date(2020, 12, 27), *DAYS[-5:]}
EDGE_CASE_STRINGS = [None, "", " padded ", "007", "größe"]
EDGE_CASE_STRINGS += ['say "hi", twice', "two\nlines\r\n", "\\N", "a\\"]
GROUP_NAMES = ["North", "North", "North", "north", "North ", "", None]

_DIRTY_NUMBERS = [
    "1.005",
    "-2.675",
    " 3 ",
    '"4.00"',
    '"5,50"',
    "$6",
    "n/a",
    "1e1",
    ".5",
    "1e16",
]
_DIRTY_FIELDS = {
    schemas.MEASURE_TYPE: _DIRTY_NUMBERS,
    "int": ["1.0", " 0", "0.5", "Y", "2147483648", "1e0"],
    "date": [
        "2020-11-7",
        " 2020-11-17 ",
        "2020-02-30",
        "11/17/2020",
        "2020",
        "2020-11-17 10:00",
    ],
    "bigint": ["01", "A1", " 1", '"1"', '"1,""x"""'],
}


def write_adversarial_warehouse(warehouse_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_warehouse(
        warehouse_dir,
        pos_sales=_generate_sales(rng),
        store_inventory=_generate_inventory(rng),
        fiscal_calendar=make_calendar_rows(
            [day for day in DAYS if day not in DAYS_MISSING_FROM_CALENDAR]
        ),
        stores=_generate_stores(rng),
        products=_generate_products(rng),
        product_snapshots=_generate_snapshots(rng),
        landing_objects=_generate_landing_objects(rng),
        landing_lines=_lines(rng),
    )


def _random_load_timestamp(rng: random.Random, day: date) -> datetime:
    delay = timedelta(rng.choice([0, 0, 0, 1, 1, 2, 9, 40, -3]))
    time_of_day = rng.choice([time(0), time(3), time(3, 0, 0, 1), time(23)])
    return datetime.combine(day + delay, time_of_day)


def _inject_nulls(rng: random.Random, row: dict, non_nullable: Sequence[str]) -> dict:
    return {
        name: row[name] for name in row if name in non_nullable or rng.random() > 0.06
    }


def _generate_sales(rng: random.Random) -> list[dict]:
    rows = []
    for receipt in range(1300):
        store = rng.choice([1, 1, 1, 2, 3, 99])
        day = rng.choice([*DAYS, date(2000, 1, 1)])
        if store == 3 and day.month == 12:
            continue
        first_product = rng.choice([1, 1, 1, 2, 3, 4, 7, 8, 11, 77])
        # Simulate a faulty POS terminal that reuses one transaction id on a third of all receipts.
        trans_id = rng.choice([0, receipt, receipt])
        for product in range(first_product, first_product + rng.randint(1, 3)):
            quantity = rng.choice([1, 1, 1, 2, 2, 3, 0.35, 9, 10, 0, -1, -2])
            quantity *= 100 if rng.random() < 0.01 else 1
            price = rng.choice([0.5, 1.99, 4])
            discount = rng.choice([0, 0, 0.25])
            amount = round(quantity * price * (1 - discount), 2)
            cost = quantity * 1.2
            hhmm = rng.choice([0, 905, 975, 1430, 2359, 9999, -5])
            values = (trans_id, product, store, day, hhmm)
            values += (
                quantity,
                price,
                amount,
                discount,
                cost,
                rng.choice([amount - cost, 1]),
            )
            values += (None if store == 2 else 0.1, _random_load_timestamp(rng, day))
            row = _inject_nulls(
                rng, dict(zip(schemas.SALES_SCHEMA, values)), ["trans_id", "loaded_at"]
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
            if rng.random() < 0.05:
                rows.append({**row, "loaded_at": row["loaded_at"] + timedelta(45)})
    return rows


def _generate_inventory(rng: random.Random) -> list[dict]:
    rows = []
    store_products = [
        (store, product) for store in (1, 2, 3, 4, 99) for product in (1, 2, 3, 20, 77)
    ]
    for _ in range(2600):
        day = rng.choice([*DAYS, date(2021, 12, 31)])
        values = (
            day,
            *rng.choice(store_products),
            rng.choice([-1, 0, 0, 1, 2, 2.5, 9, 10, 40]),
        )
        values += (
            rng.choice([0, 0, -1, 6, 12]),
            rng.choice([0, 0, 0, 0, 0, 1, 1, 1, 2, -1]),
        )
        values += (rng.choice([0, 0, 1.5]), rng.choice([0, 0, 0, 1, 2]))
        values += (
            day + timedelta(rng.randint(-2, 9)),
            _random_load_timestamp(rng, day),
        )
        non_nullable = [*schemas.STORE_PRODUCT_DAY_KEY, "loaded_at"]
        row = _inject_nulls(
            rng, dict(zip(schemas.INVENTORY_SCHEMA, values)), non_nullable
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 2])
    return rows


def _generate_stores(rng: random.Random) -> list[dict]:
    text_columns = ("store_name", "addr", "city", "postal_cd")
    return [
        {
            "store_key": key,
            **{name: rng.choice(EDGE_CASE_STRINGS) for name in text_columns},
            "store_type": rng.choice(["Market", None]),
            "region_name": region,
            "floor_area": rng.choice([None, 900]),
            "open_dt": rng.choice([None, date(2001, 2, 3)]),
        }
        for key, region in enumerate(GROUP_NAMES, start=1)
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    long_chain = {key: key + 1 for key in range(8, 30)}
    successors = {1: 2, 2: 3, 3: 2, 4: 4, 5: 999, 7: 12, **long_chain}
    text_columns = ("prod_name", "brand_name", "prod_desc")
    return [
        {
            "prod_key": key,
            **{name: rng.choice(EDGE_CASE_STRINGS) for name in text_columns},
            "category_name": GROUP_NAMES[key % len(GROUP_NAMES)],
            "list_price": rng.choice([None, 0.5, 4]),
            "status_name": rng.choice(["active", "active", "retired", None]),
            "replaced_by_key": successors.get(key),
        }
        for key in range(1, 31)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for snapshot_date in DAYS[4::9]:
        for key in rng.sample(range(1, 13), 9):
            values = (key, snapshot_date, rng.choice(["Tea"] * 5 + [None]))
            values += (rng.choice(["Drinks"] * 6 + ["drinks", "", None]),)
            values += (rng.choice([2] * 6 + [2.5, None]), None)
            rows += [dict(zip(schemas.PRODUCT_SNAPSHOTS_SCHEMA, values))] * rng.choice(
                [1, 1, 3]
            )
    return rows


def _generate_landing_objects(rng: random.Random) -> list[dict]:
    rows = []
    for batch_date in rng.sample(DAYS[:30], 24):
        for table in NIGHTLY_TABLES:
            name = f"{table}_{batch_date:%Y%m%d}.csv"
            key = rng.choice(
                [name] * 30 + [name.upper(), f"archive/{name}", f"{name}.tmp"]
            )
            delay = rng.choice(
                [timedelta(hours=hours) for hours in (2, 2, 3, -5)] * 4 + [None]
            )
            modified_at = datetime.combine(batch_date, time()) + (
                delay or timedelta(hours=3, microseconds=1)
            )
            rows.append({"object_key": key, "modified_at": modified_at})
    return rows


def _generate_raw_field(rng: random.Random, data_type: str) -> str:
    if rng.random() < 0.1:
        return rng.choice([*_DIRTY_FIELDS[data_type], "", '""', "\\N", '"\\N"'])
    return rng.choice(
        ["2020-11-16", "2020-11-17"] if data_type == "date" else ["0"] + ["1"] * 5
    )


def _lines(rng: random.Random) -> list[dict]:
    batch_dates = ("20201117", "20201118", "20201120")
    files = [
        f"{feed}_{batch_date}.csv"
        for feed in ("sales", "inventory")
        for batch_date in batch_dates
    ]
    files += [
        "sales_20201119.csv",
        "sales_2020-11-3.csv",
        "inventory_20201121.csv",
        "notes.txt",
    ]
    rows = []
    for piece_id, name in enumerate(files * 2):
        columns = (
            schemas.SALE_COLUMNS if name.startswith("sales") else schemas.STOCK_COLUMNS
        )
        header = rng.sample(list(columns), len(columns) - rng.choice([0, 0, 0, 2]))
        lines = [
            ",".join(
                rng.choice([column, column.upper(), f'"{column}"']) for column in header
            )
        ]
        for _ in range(rng.choice([0, 90, 90, 90, 90])):
            fields = [_generate_raw_field(rng, columns[column]) for column in header]
            malformed_rows = [
                [],
                fields[:3],
                [*fields, '"see ""log"", ' + "x," * 3000 + '"'],
            ]
            lines.append(",".join(rng.choice([fields] * 60 + malformed_rows)))
        rows += [
            {
                "piece_id": piece_id,
                "line_no": line_no,
                "file_name": name,
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
            if (piece_id, line_no) != (1, 1)
        ]
    rng.shuffle(rows)
    return rows
