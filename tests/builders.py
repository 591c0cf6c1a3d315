"""Builders for small test input tables. All customer data is synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientela import schema

HEADER = ",".join(schema.RAW_SCHEMA.names)

TABLE_SCHEMAS = {
    "campaign_customers": to_arrow_schema(schema.CUSTOMERS_SCHEMA),
    "customer_updates": to_arrow_schema(schema.UPDATES_SCHEMA),
    "campaign_file_lines": to_arrow_schema(schema.LINES_SCHEMA),
    "raw_collection": to_arrow_schema(schema.DUMP_SCHEMA),
    "value_translations": pa.schema(
        {
            "entry_id": pa.int64(),
            "field_name": pa.string(),
            "source_text": pa.string(),
            "target_text": pa.string(),
        }
    ),
    "band_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "scheme_name": pa.string(),
            "measure_name": pa.string(),
            "lower_bound": pa.float64(),
            "upper_bound": pa.float64(),
            "band_label": pa.string(),
        }
    ),
}


def customer(customer_id: int | None = 1, **changed) -> dict:
    """Build a complete customer record with a spend of 10 per product group. ``changed`` overrides the defaults."""
    defaults = dict.fromkeys(schema.CUSTOMERS_SCHEMA.names, 0) | dict.fromkeys(
        schema.AMOUNT_COLUMNS, 10
    )
    defaults |= {
        "year_birth": 1970,
        "education": "Graduation",
        "marital_status": "Single",
        "income": 50000.0,
    }
    return (
        defaults
        | {"id": customer_id, "dt_customer": date(2013, 4, 25), "recency": 30}
        | changed
    )


def update(
    update_id: int,
    customer_id: int | None,
    day: float = 0,
    lag_days: float = 0,
    **changed,
) -> dict:
    """Build a customer update that occurred ``day`` days after 2014-10-01 and was received ``lag_days`` later."""
    changed_at = datetime(2014, 10, 1) + timedelta(days=day)
    metadata = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=lag_days),
    }
    return metadata | customer(customer_id, **changed)


def csv_line(customer_id: int | str = 1, **changed) -> str:
    """Format a customer as a CSV export line. Overrides are written verbatim, without quoting or escaping."""
    row = customer(customer_id, dt_customer="25-04-2013") | changed
    return ",".join(str(row[name]) for name in schema.CUSTOMERS_SCHEMA.names)


def file_lines(file_name: str, lines: Iterable[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_random_customers(n_customers: int, seed: int = 0) -> list[dict]:
    """Generate random customers whose spend correlates with income, and response with spend and recent purchases."""
    rng = random.Random(seed)

    def make_customer(index: int) -> dict:
        wealth = rng.gauss(0, 1)
        recency = rng.randrange(100)
        return customer(
            2**33 + index,
            year_birth=rng.randint(1940, 1996),
            education=rng.choice(["Graduation", "Master", "PhD", "Basic"]),
            marital_status=rng.choice(["Single", "Married", "Together"]),
            income=float(round(50_000 * math.exp(0.4 * wealth))),
            kidhome=rng.randrange(2),
            teenhome=rng.randrange(2),
            dt_customer=date(2012, 1, 1) + timedelta(days=rng.randrange(1000)),
            recency=recency,
            response=int(wealth - recency / 30 + rng.gauss(0, 1) > 0),
            **{
                name: round(math.exp(4 + wealth + rng.gauss(0, 0.6)))
                for name in schema.AMOUNT_COLUMNS
            },
            **{name: rng.randrange(14) for name in schema.ACTIVITY_COLUMNS},
            **{name: int(rng.random() < 0.07) for name in schema.OFFER_COLUMNS},
        )

    return [make_customer(index) for index in range(n_customers)]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(4)


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a multi-partition DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table])
    ).repartition(4)


def write_export(path: Path, lines: Iterable[str], line_ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table as three Parquet files and return the folder. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(3):
            write_rows(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::3],
            )
    return str(folder)
