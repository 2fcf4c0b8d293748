"""Builders for small input tables. All names and texts, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DEFAULT_PRODUCT = {
    "product_id": "P1",
    "product_name": "Day Cream",
    "brand_name": "Aster",
    "loves_count": "10",
    "rating": "4",
    "reviews": "4",
    "price_usd": "20",
    "primary_category": "Skin",
    "secondary_category": "Moisture",
    "tertiary_category": "Cream",
}
DEFAULT_REVIEW = {
    "product_id": "P1",
    "rating": "5",
    "is_recommended": "1",
    "submission_time": "2024-03-14",
    "review_text": "A pleasant cream for every day",
    "review_title": "Fine",
    "product_name": "Day Cream",
    "brand_name": "Aster",
    "price_usd": "20",
}

_TEXT, _LIST = pa.string(), pa.list_(pa.string())
SCHEMAS = {
    "raw_products": {
        "ingest_order": pa.int64(),
        **dict.fromkeys(DEFAULT_PRODUCT, _TEXT),
    },
    "raw_reviews": {
        "ingest_order": pa.int64(),
        "shard": pa.int32(),
        **dict.fromkeys(DEFAULT_REVIEW, _TEXT),
    },
    "next_reviews": {
        "ingest_order": pa.int64(),
        "shard": pa.int32(),
        **dict.fromkeys(DEFAULT_REVIEW, _TEXT),
    },
    "product_updates": {
        "update_id": pa.int64(),
        "exported_at": pa.timestamp("us"),
        **dict.fromkeys(DEFAULT_PRODUCT, _TEXT),
    },
    "csv_files": {
        "file_id": pa.int64(),
        "kind": _TEXT,
        "file_name": _TEXT,
        "content": _TEXT,
    },
    "report_filters": {
        "filter_id": pa.int64(),
        "brands": _LIST,
        "categories": _LIST,
        "risks": _LIST,
    },
    "stop_words": {"word": _TEXT},
}
_DEFAULTS = {
    "raw_products": DEFAULT_PRODUCT,
    "raw_reviews": {"shard": 1, **DEFAULT_REVIEW},
    "next_reviews": {"shard": 9, **DEFAULT_REVIEW},
    "product_updates": {"exported_at": datetime(2024, 12, 1), **DEFAULT_PRODUCT},
    "csv_files": {"kind": "reviews", "file_name": "export.csv"},
}

# Make Spark plan small tables like large ones by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Rows = Iterable[Mapping[str, object]]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an input table from per-row overrides of the default record. IDs start at 1 by default."""
    id_column = next(iter(SCHEMAS[table_name]))
    records = [
        {id_column: row_id, **_DEFAULTS.get(table_name, {}), **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Return the result of :func:`build_arrow_table` as a DataFrame."""
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_shop_dataset(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables and return the data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. Use only for keys that the test session leaves at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def write_edge_case_dataset(data_dir: Path) -> str:
    """Write a dataset with nulls, ties, near-identical keys, out-of-order shards and a hot key in a third of the reviews."""
    rng = random.Random(7)
    product_ids = [
        None,
        "",
        "NA",
        "p1",
        "P1 ",
        "\U0001f600",
        "\uff21",
        *(f"P{i}" for i in range(1, 40)),
    ]
    product_choices = {
        "product_id": product_ids,
        "product_name": [
            None,
            "N/A",
            " padded ",
            'say "hi", ok',
            "back\\slash\\",
            "two\nlines",
            "a\r\nb\r",
            "#1 美",
        ],
        "brand_name": [
            None,
            "Unknown",
            "Aster",
            "Aster",
            "aster",
            "Aster ",
            "Birch",
            "\U0001f600",
            "\uff21",
            "O'Hara",
        ],
        "loves_count": [None, "0", "1.2E3", "1,204", " 7 ", "4f"],
        "rating": [None, "nan", "2.5", "3.", "3.75", "4", "4.25", "+4.5", "5", "1e999"],
        "reviews": [None, "-1", "-3", "0", "9", "9", "120.0"],
        "price_usd": [
            None,
            "$24",
            "0.99",
            "1",
            "500",
            "500.01",
            *(str(price) for price in range(10, 40, 2)),
        ],
        "primary_category": [None, "Skin", "Skin", "Skin", "skin", "Hair, Nails"],
        "secondary_category": ["null", "Care", "Color"],
        "tertiary_category": [None, "Oil", "Care"],
    }
    dates = [
        (date(2024, 1, 1) + timedelta(days=offset)).isoformat()
        for offset in range(0, 200, 3)
    ]
    review_choices = {
        "shard": [-1, 2, 7],
        "product_id": [*product_ids, "X1", "X2", *["P1", "P2", "P3"] * 15],
        "rating": [None, "five", "0", "1", "2", "2.5", "3", " 4", "5", "5.0", "10"],
        "is_recommended": [None, "yes", "0.0", "1", "1", "1", "1", "2"],
        "submission_time": [
            *dates,
            *[
                None,
                "2023-02-30",
                "2024-03-10 02:30:00",
                "1969-12-31T23:59:59",
                "1/2/24",
            ]
            * 3,
        ],
        "review_title": [
            None,
            "",
            "None",
            "Leaks",
            "leaks",
            "Leaks ",
            "\U0001f600",
            "\uff21",
        ],
        "product_name": product_choices["product_name"],
        "brand_name": product_choices["brand_name"],
        "price_usd": [None, "20", "20.0", "1"],
    }
    words = "the a not it pump leaks smell rash greasy lovely soft 10 x crème <b> www.example.org/x WOW!".split()

    def sample_row(column_choices: Mapping[str, list]) -> dict[str, object]:
        return {name: rng.choice(values) for name, values in column_choices.items()}

    def randomize_ingest_order(
        rows: list[dict[str, object]],
    ) -> list[dict[str, object]]:
        ingest_orders = rng.sample(range(-1_000, 10_000), len(rows))
        return [
            {**row, "ingest_order": order} for row, order in zip(rows, ingest_orders)
        ]

    texts = [
        None,
        "n/a",
        "abcde fghi",
        "abcde fghij",
        "a b c d e f g",
        "しっとりしています、毎晩",
        "word " * 12_000 + "end",
    ]
    texts += [" ".join(rng.choices(words, k=rng.randint(2, 12))) for _ in range(70)]
    reviews = [
        {**sample_row(review_choices), "review_text": rng.choice(texts)}
        for _ in range(600)
    ]
    reviews += [
        {
            **sample_row(review_choices),
            "product_id": "P2",
            "review_text": "The pump LEAKS, again",
        }
        for _ in range(300)
    ]
    updates = [
        {
            **sample_row(
                {**product_choices, "product_id": [*product_ids[:25], "X1", "N1"]}
            ),
            "update_id": update_id,
        }
        | {"exported_at": datetime(2024, 12, rng.randint(1, 2))}
        for update_id in rng.sample(range(500), 50)
    ]
    timestamps = [
        "01/02/2025",
        "14/03/2025 23:59:59",
        "30/02/2025",
        "2025-01-05T10:00:00.25",
    ]
    timestamps += [" 03/09/2025 02:30:00\t", "NA"]
    next_choices = {
        **review_choices,
        "shard": [9],
        "submission_time": timestamps,
        "product_id": ["P1", "P2", "N1", "p1", None],
    }
    next_choices["review_text"] = [
        *texts[7:20],
        *(f"The parcel came {days} days late, it leaks" for days in range(30)),
    ]
    return write_shop_dataset(
        data_dir,
        raw_products=randomize_ingest_order(
            [sample_row(product_choices) for _ in range(110)]
        ),
        raw_reviews=randomize_ingest_order(reviews),
        product_updates=updates + updates[::4],
        report_filters=[
            {"brands": [], "categories": [], "risks": []},
            {"brands": None, "categories": None, "risks": ["High", "High", "Low"]},
            {"brands": [None], "categories": [], "risks": []},
            {
                "brands": ["Aster", None, "Aster", "\U0001f600"],
                "categories": ["Skin", "Unknown"],
                "risks": None,
            },
            {"brands": ["Nobody"], "categories": [], "risks": []},
        ],
        stop_words=[{"word": word} for word in ("the", "it", "not", "a", "Pump", "")],
        next_reviews=randomize_ingest_order(
            [sample_row(next_choices) for _ in range(150)]
        ),
    )
