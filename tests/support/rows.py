"""Factories for source rows. All people, contact details and amounts are synthetic test data."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.entities import Entity
from tillhouse.sources.exports import TABLE_NAMES

SCHEMAS = {
    name: to_arrow_schema(entity.schema) for entity, name in TABLE_NAMES.items()
} | {
    "landing_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "entity": pa.string(),
            "dt": pa.date32(),
            "line": pa.string(),
        }
    ),
    "source_documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "entity": pa.string(),
            "dt": pa.date32(),
            "body": pa.string(),
        }
    ),
    "fx_rates": pa.schema(
        {
            "fetched_at": pa.timestamp("us", "UTC"),
            "currency": pa.string(),
            "rate": pa.float64(),
        }
    ),
}

day = date.fromisoformat


def at(text: str | None) -> datetime | None:
    """Parse a string such as '2025-08-02' or '2025-08-02 02:00' as a UTC datetime."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def order(
    order_id: str,
    ingested_at: str,
    ordered_at: str | None,
    amount_usd: float | None = 10.0,
    **fields,
) -> dict:
    defaults = {
        "user_id": 1,
        "currency": "USD",
        "order_status": "completed",
        "total_amount_local": amount_usd,
    }
    metadata = {"source": "test", "ingestion_ts": at(ingested_at)}
    return (
        {
            "order_id": order_id,
            "order_date": at(ordered_at),
            "total_amount_usd": amount_usd,
        }
        | defaults
        | metadata
        | fields
    )


def line(
    line_id: str,
    order_id: str | None,
    ingested_at: str,
    price: float | None = 10.0,
    **fields,
) -> dict:
    defaults = {"product_id": 1, "quantity": 1, "unit_price": price, "discount_pct": 0}
    metadata = {"source": "test", "ingestion_ts": at(ingested_at)}
    return (
        {"order_item_id": line_id, "order_id": order_id, "final_price": price}
        | defaults
        | metadata
        | fields
    )


def make_extract_row(record_id: int, ingested_at: str | datetime, **fields) -> dict:
    """Build a row for a user or product extract."""
    ingestion_ts = at(ingested_at) if isinstance(ingested_at, str) else ingested_at
    return {"id": record_id, "source": "test", "ingestion_ts": ingestion_ts} | fields


def create_entity_df(
    spark: SparkSession, entity: Entity, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[TABLE_NAMES[entity]]), entity.schema
    )


def write_exports(exports_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet export per table. Omitted tables are written with no rows."""
    exports_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            exports_dir / f"{name}.parquet",
        )
    return str(exports_dir)


def read_exports(exports_dir: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(exports_dir / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def write_landing_file(
    root: Path, entity: Entity, dt: str, *lines: str, name: str = "part.json"
) -> None:
    """Write a text file to an entity's date partition."""
    partition_dir = root / entity.name / f"dt={dt}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text("\n".join(lines), encoding="utf-8")
