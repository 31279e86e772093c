"""Builders for small test input datasets. All data here is synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import INPUT_SCHEMAS

WEEK_1, WEEK_2, WEEK_3 = (datetime(2026, 1, day, 6) for day in (5, 12, 19))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder``; omitted tables are empty. Decimals may be strings."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.pop(table_name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])

    def coerce_value(field: pa.Field, value: object) -> object:
        is_decimal = pa.types.is_decimal(field.type) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {f.name: coerce_value(f, v) for f, v in zip(schema, row, strict=True)}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_order(
    order_id,
    customer_id,
    order_date,
    quantity=1,
    price=100,
    *,
    geo=1,
    product=1,
    discount=0,
):
    """Build an order line in channel 1 with a unit cost of 40."""
    return (
        order_id,
        customer_id,
        product,
        order_date,
        geo,
        1,
        quantity,
        price,
        40,
        discount,
    )


def make_event(event_id, customer_id, event_date, event_type="signup", change=None):
    default_change = "-5.99" if event_type == "cancel" else "5.99"
    return (
        event_id,
        customer_id,
        event_date,
        event_type,
        "5.99",
        change or default_change,
    )


def make_small_dataset() -> dict[str, list[tuple]]:
    """Build a four-month dataset small enough to verify by hand. It triggers only warnings."""
    extracted_at = datetime(2024, 3, 1)
    return {
        "raw_geo": [(1, "Aland", "North", "AA"), (2, "Beland", "South", "")],
        "raw_channels": [(1, "Web"), (2, "Shop")],
        "raw_products": [(1, "Band", "Grey", 100, 40)],
        "raw_customers": [
            (1, "2024-01-10", 1, 1),
            (2, "2024-01-31", 2, None),
            (3, "2024-01-31", 1, 2),
        ],
        "customer_extracts": [
            (1, "2024-01-10", 2, 1, extracted_at),
            (2, "2024-01-31", 2, 1, extracted_at),
            (4, "2024-04-03", 1, 1, extracted_at),
        ],
        "raw_orders": [
            make_order(1, 1, "2024-01-10", 2),
            make_order(1, 1, "2024-01-10", 2),
            make_order(2, 2, "2024-01-31", 1, 90, geo=None, discount=10),
            make_order(3, 99, "2024-02-29"),
            make_order(4, 1, "2024-02-15", 1, 0),
            make_order(5, 1, "2024-04-02", 3, 85, geo=2, discount=15),
            make_order(6, 4, "2024-04-03", 0),
        ],
        "raw_subscription_events": [
            make_event(1, 1, "2024-01-12"),
            make_event(1, 1, "2024-01-12"),
            make_event(2, 2, "2024-02-05"),
            make_event(3, 1, "2024-02-11", "cancel"),
            make_event(4, 3, "2024-04-10"),
        ],
        "raw_returns_warranty": [
            (1, 1, "2024-01-25", "warranty", "repaired", 40),
            (2, 2, "2024-02-20", "return", "refunded", 90),
            (3, 3, "2024-03-15", "warranty", "replaced", 40),
            (4, 999, "2024-04-20", "warranty", "repaired", 40),
        ],
    }


def make_messy_dataset(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate random tables that violate every assumption the inputs don't guarantee.

    The data is skewed toward one customer and one order id. It includes nulls, duplicates,
    conflicting ids, ties, negative amounts, edge-case strings, empty months and outlier dates.
    """
    rng = random.Random(seed)
    edge_dates = [
        "1999-12-31",
        "2023-12-31",
        "2024-01-01",
        "2025-12-31",
        "2026-01-01",
        "2100-02-28",
    ]
    load_times = [
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(2024, 7, 1),
        datetime(2024, 7, 1, 2, 30),
        datetime(2024, 7, 1, 23, 59),
        datetime(2025, 3, 9, 2, 30),
        datetime(2026, 1, 1, 2, 30),
    ]
    edge_strings = ["", " ", "NA", "null", 'say "hi", ok', "back\\slash\\"]
    edge_strings += [" two\nlines\r\n", "größe 交換 😀"]

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def random_date() -> str:
        if rng.random() < 0.3:
            return rng.choice(
                [*edge_dates, *["2024-07-01", "2024-07-02", "2025-06-15"] * 4]
            )
        candidate = date(2024, 1, 1) + timedelta(rng.randrange(731))
        return random_date() if candidate.month == 3 else candidate.isoformat()

    def random_amount(low: int, high: int):
        return maybe_null(
            Decimal(rng.randint(low * 100, high * 100) * (rng.random() > 0.03)) / 100
        )

    def random_customer_id():
        return maybe_null(7 if rng.random() < 0.33 else rng.randint(-3, 130))

    def random_order_id(max_id: int) -> int:
        return 11 if rng.random() < 0.15 else rng.randint(1, max_id)

    def make_order_row(order_id):
        dimension_ids = [maybe_null(rng.randint(1, max_id)) for max_id in (8, 9, 5)]
        amounts = [
            maybe_null(rng.choice([-1, 0, 1, 1, 2, 30])),
            random_amount(-9, 400),
            random_amount(1, 150),
        ]
        return (
            order_id,
            random_customer_id(),
            dimension_ids[0],
            random_date(),
            *dimension_ids[1:],
            *amounts,
            random_amount(0, 30),
        )

    def make_event_row(event_id):
        event_type = rng.choice(
            ["signup"] * 10 + ["cancel"] * 8 + ["Signup", "cancel ", ""]
        )
        change = rng.choice(
            ["-5.99" if event_type == "cancel" else "5.99"] * 40
            + ["6.00", "7.49", None]
        )
        return (
            event_id,
            random_customer_id(),
            random_date(),
            maybe_null(event_type),
            maybe_null("5.99"),
            change,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    def make_deliveries(rows: list[tuple]) -> list[tuple]:
        return [
            (*row, rng.choice([WEEK_1, WEEK_2, WEEK_3])) for row in add_duplicates(rows)
        ]

    def make_customer_row(customer_id):
        return (
            customer_id,
            random_date(),
            maybe_null(rng.choice([1, 1, 2, 9]), 0.2),
            maybe_null(rng.randint(1, 2)),
        )

    def make_csv_line(row: tuple) -> str | None:
        fields = ["" if value is None else str(value) for value in row]
        field_index = rng.randrange(10)
        edge_values = [
            '"',
            '"1,2"',
            '""',
            '"""7"""',
            "1,",
            " 1",
            "1.234",
            "+1",
            "٣",
            "2025-02-30",
            "1\n",
        ]
        edge_values += [
            "9" * 19,
            "2147483648",
            "0" * 3000 + "5",
            f'"{fields[field_index]}"',
            '"1"2',
            "-",
            "-0",
        ]
        fields[field_index] = (
            rng.choice(edge_values) if rng.random() < 0.6 else fields[field_index]
        )
        return maybe_null(",".join(fields), 0.02)

    def random_timestamp():
        return maybe_null(datetime(1997, 1, 1) + timedelta(hours=rng.randrange(4000)))

    orders = [make_order_row(random_order_id(900)) for _ in range(600)]
    orders += [(*row[:4], None, *row[5:]) for row in rng.sample(orders, 30)]
    orders += [
        (2000 + n, 1, 1, "2025-03-05", 1, 1, None, None, None, None) for n in range(2)
    ]
    events = [make_event_row(rng.randint(1, 1500)) for _ in range(700)]
    events += [(*row[:3], "cancel", None, "-5.99") for row in rng.sample(events, 60)]
    extract_keys = {
        (rng.choice([7, rng.randint(1, 125)]), rng.choice(load_times))
        for _ in range(500)
    }
    claim_types = ["warranty"] * 6 + ["return"] * 3 + ["Warranty", "return ", ""]
    prices = [1234.5, 99.99, 0.0, -20.0, None, float("nan"), float("inf")]
    return {
        "raw_geo": [
            (
                n,
                maybe_null(f"Land {n % 3}", 0.2),
                maybe_null(f"Zone {n % 2}", 0.2),
                maybe_null(edge_strings[n % 4], 0.2),
            )
            for n in range(1, 9)
        ],
        "raw_channels": [
            (1, "Web"),
            (2, "Web"),
            (3, None),
            (4, "Müller, Söhne"),
            (6, "Unused"),
        ],
        "raw_products": [
            (
                n,
                maybe_null(f"Model {n % 3}", 0.25),
                rng.choice(edge_strings),
                random_amount(100, 400),
                random_amount(1, 150),
            )
            for n in range(1, 8)
        ],
        "raw_customers": [make_customer_row(n) for n in range(-2, 100)],
        "customer_extracts": add_duplicates(
            [
                (*make_customer_row(n), load_time)
                for n, load_time in sorted(extract_keys)
            ]
        ),
        "raw_orders": add_duplicates(orders),
        "raw_subscription_events": add_duplicates(events),
        "raw_returns_warranty": [
            (
                n,
                maybe_null(random_order_id(1100)),
                random_date(),
                maybe_null(rng.choice(claim_types)),
            )
            + (maybe_null(rng.choice(edge_strings)), random_amount(-5, 300))
            for n in range(400)
        ],
        "order_deliveries": make_deliveries(
            [make_order_row(maybe_null(random_order_id(1200))) for _ in range(200)]
            + rng.sample(orders, 40)
            + [make_order(3000, 1, "2024-03-31")]
        ),
        "event_deliveries": make_deliveries(
            [make_event_row(maybe_null(rng.randint(1, 1800))) for _ in range(150)]
            + rng.sample(events, 30)
        ),
        "order_csv_lines": [
            (n, f"file{n // 200}.csv", n % 200 + 1, make_csv_line(row))
            for n, row in enumerate(orders)
        ],
        "orders": [(n, random_timestamp()) for n in range(40)],
        "lineitem": add_duplicates(
            [
                (
                    random_order_id(45),
                    rng.choice(prices),
                    maybe_null(0.05),
                    random_timestamp(),
                )
                for _ in range(300)
            ]
        ),
    }
