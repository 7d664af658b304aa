"""Test the JSON ingestion jobs against a line-by-line reference implementation in plain Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import ArrayType, StructType

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import write_exports
from tests.support.strict_json import validate_line, parse_or_none, scalar_or_none
from tillhouse.models.duckdb_sql import CATEGORY_SALES
from tillhouse.plans.jobs import daily_run_end_to_end
from tillhouse.sources import jobs
from tillhouse.sources.entities import (
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    json_key,
)
from tillhouse.sources.exports import TABLE_NAMES
from tillhouse.streaming.jobs import stream_bronze_ingest

AMOUNT_FIELDS = {ORDERS: "total_amount_local", ORDER_ITEMS: "final_price"}
NAME_FIELDS = {USERS: "username", PRODUCTS: "title"}
TYPE_PRECEDENCE = (
    "bigint",
    "double",
    "boolean",
    "timestamp",
    "date",
    "struct",
    "array",
)


@pytest.fixture(scope="module")
def landed(awkward_tables):
    """Return each entity's landing lines in order, with the parsed record or rejection reason in ``verdict``."""
    lines = sorted(awkward_tables["landing_lines"], key=lambda row: row["line_id"])
    return {
        entity: [
            row | {"verdict": validate_line(row["line"], entity)}
            for row in lines
            if row["entity"] == entity.name
        ]
        for entity in ENTITIES
    }


def good(lines):
    return [row for row in lines if isinstance(row["verdict"], dict)]


def records(lines):
    return [row["verdict"] for row in good(lines)]


def get_latest_extract(lines):
    latest_dt = max(row["dt"] for row in good(lines))
    return records(row for row in lines if row["dt"] == latest_dt)


def get_nested_value(record, *path):
    for name in path:
        record = record and record[name]
    return record


def parse_json_objects(lines):
    """Return a ``(dt, parsed object)`` pair for each line that is a JSON object."""
    return [
        (row["dt"], value)
        for row in lines
        if isinstance(value := parse_or_none(row["line"]), dict)
    ]


def inferred_type(values):
    matching_types = (
        name
        for name in TYPE_PRECEDENCE
        if all(scalar_or_none(v, name) is not None for v in values)
    )
    return next(matching_types, "string") if values else "string"


def matches_type(value, data_type):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return all(
            matches_type(field_value, data_type[key.lower()].dataType)
            for key, field_value in value.items()
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return all(matches_type(element, data_type.elementType) for element in value)
    return value is None or scalar_or_none(value, data_type.simpleString()) is not None


def parse_source_records(tables, entity):
    for document in tables["source_documents"]:
        value = (
            parse_or_none(document["body"])
            if document["entity"] == entity.name
            else None
        )
        if entity.full_extract:
            value = value.get(entity.name) if isinstance(value, dict) else None
        metadata = {
            "entity": entity.name,
            "dt": document["dt"],
            "source": entity.source,
        }
        for record in value if isinstance(value, list) else ():
            if isinstance(record, dict):
                yield metadata | {"ingestion_ts": jobs.LANDING_TIME}, record


@pytest.mark.parametrize("job", [daily_run_end_to_end])
def test_daily_run_aggregates_history_and_valid_landing_lines(
    job, job_rows, landed, awkward_tables, tmp_path
):
    def deduplicate(entity, rows):
        return list(
            {
                row[entity.key]: row
                for row in sorted(rows, key=lambda row: row["ingestion_ts"])
            }.values()
        )

    tables = {
        TABLE_NAMES[e]: deduplicate(
            e, awkward_tables[TABLE_NAMES[e]] + records(landed[e])
        )
        for e in AMOUNT_FIELDS
    }
    products = deduplicate(PRODUCTS, get_latest_extract(landed[PRODUCTS]))
    tables["product_extracts"] = [
        product | {"ingestion_ts": jobs.LANDING_TIME} for product in products
    ]
    assert_same_rows(
        job_rows(job), run_sql(CATEGORY_SALES, write_exports(tmp_path, **tables))
    )


@pytest.mark.parametrize("job", [jobs.landing_quarantine])
def test_invalid_lines_are_quarantined_with_reason(job, job_rows, landed):
    expected = [
        {name: row[name] for name in ("line_id", "entity", "dt", "line")}
        | {"reason": row["verdict"]}
        for lines in landed.values()
        for row in lines
        if isinstance(row["verdict"], str) and row["verdict"] != "blank"
    ]
    assert {row["reason"] for row in expected} == {
        "malformed",
        "not_object",
        "missing_key",
        "bad_type",
    }
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [jobs.bronze_daily_ingest])
def test_load_log_accounts_for_every_line(job, job_rows, landed):
    expected = []
    for entity, lines in landed.items():
        row_count = 0
        for dt in sorted({row["dt"] for row in lines}):
            day_lines = [row for row in lines if row["dt"] == dt]
            loaded = len(good(day_lines))
            blank = sum(row["verdict"] == "blank" for row in day_lines)
            row_count = (
                (loaded or row_count) if entity.full_extract else row_count + loaded
            )
            counts = {
                "total_lines": len(day_lines),
                "blank_lines": blank,
                "good_lines": loaded,
                "rows_in_table": row_count,
            }
            expected.append(
                {
                    "entity": entity.name,
                    "dt": dt,
                    "bad_lines": len(day_lines) - blank - loaded,
                }
                | counts
            )
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize(
    ("job", "entity"),
    [(jobs.bronze_load_orders, ORDERS), (jobs.bronze_load_order_items, ORDER_ITEMS)],
)
def test_valid_sales_lines_are_appended_to_history(
    job, entity, job_rows, landed, awkward_tables
):
    assert_same_rows(
        job_rows(job), awkward_tables[TABLE_NAMES[entity]] + records(landed[entity])
    )


@pytest.mark.parametrize("job", [jobs.bronze_load_users])
def test_latest_extract_with_valid_lines_overwrites_users(job, job_rows, landed):
    expected = [
        {name: user[name] for name in ("id", "email", "age", "ingestion_ts")}
        | {
            "first_name": user["firstname"],
            "birth_date": user["birthdate"],
            "city": get_nested_value(user, "address", "city"),
            "postal_code": get_nested_value(user, "address", "postalcode"),
            "company_lat": get_nested_value(
                user, "company", "address", "coordinates", "lat"
            ),
            "hair_color": get_nested_value(user, "hair", "color"),
        }
        for user in get_latest_extract(landed[USERS])
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [jobs.bronze_load_products])
def test_latest_extract_with_valid_lines_overwrites_products(job, job_rows, landed):
    expected = [
        {
            name: product[name]
            for name in ("id", "title", "category", "price", "tags", "ingestion_ts")
        }
        | {
            "review_count": (
                None if product["reviews"] is None else len(product["reviews"])
            ),
            "last_review_at": max(
                filter(
                    None,
                    (get_nested_value(r, "date") for r in product["reviews"] or ()),
                ),
                default=None,
            ),
            "width": get_nested_value(product, "dimensions", "width"),
            "barcode": get_nested_value(product, "meta", "barcode"),
        }
        for product in get_latest_extract(landed[PRODUCTS])
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [stream_bronze_ingest])
def test_stream_loads_each_valid_sales_line_exactly_once(job, job_rows, landed):
    expected = [
        {
            name: row["verdict"].get(name)
            for name in ("order_id", "order_item_id", "order_date", "ingestion_ts")
        }
        | {
            "entity": entity.name,
            "dt": row["dt"],
            "amount": row["verdict"][amount_field],
        }
        for entity, amount_field in AMOUNT_FIELDS.items()
        for row in good(landed[entity])
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [jobs.landing_schema_inference])
def test_schema_inference_picks_first_type_matching_all_values(job, job_rows, landed):
    values_by_field = defaultdict(list)
    for entity, lines in landed.items():
        for dt, record in parse_json_objects(lines):
            for field, value in record.items():
                values_by_field[entity, dt, field] += [] if value is None else [value]
    expected = [
        {
            "entity": entity.name,
            "dt": dt,
            "field": field,
            "inferred_type": inferred_type(values),
            "value_count": len(values),
            "is_declared": field in map(json_key, entity.declared),
        }
        for (entity, dt, field), values in values_by_field.items()
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [jobs.bronze_load_autodetect])
def test_autodetect_infers_nested_types_and_loads_all_conforming_lines(
    job, job_rows, landed
):
    types = {
        (row["entity"], row["column_name"]): row["data_type"] for row in job_rows(job)
    }
    assert types["order_items", "quantity"] == types["users", "age"] == "bigint"
    assert (types["products", "price"], types["orders", "ingestion_ts"]) == (
        "double",
        "timestamp",
    )
    assert "coordinates:struct<lat:double,lng:double>" in types["users", "address"]
    assert types["products", "reviews"].startswith(
        "array<struct<comment:string,date:timestamp,rating:bigint,"
    )

    for entity, lines in landed.items():
        profile = [row for row in job_rows(job) if row["entity"] == entity.name]
        schema = StructType.fromDDL(
            ", ".join(f"{row['column_name']} {row['data_type']}" for row in profile)
        )
        valid_records = [
            (dt, record)
            for dt, record in parse_json_objects(lines)
            if matches_type(record, schema)
        ]
        latest_dt = max(dt for dt, _ in valid_records)
        expected = [
            record
            for dt, record in valid_records
            if dt == latest_dt or not entity.full_extract
        ]
        expected_counts = Counter(
            field
            for record in expected
            for field, value in record.items()
            if value is not None
        )
        assert {row["row_count"] for row in profile} == {len(expected)}
        actual_counts = [
            (row["column_name"].rstrip("_"), row["value_count"])
            for row in profile
            if row["value_count"]
        ]
        assert sorted(actual_counts) == sorted(
            (field.lower(), count) for field, count in expected_counts.items()
        )


@pytest.mark.parametrize("job", [jobs.land_catalog_pages])
def test_records_from_valid_catalog_pages_land_with_ingestion_metadata(
    job, job_rows, awkward_tables
):
    expected = [
        metadata
        | {
            "id": scalar_or_none(record.get("id"), "bigint"),
            "name": scalar_or_none(record.get(name_field), "string"),
        }
        for entity, name_field in NAME_FIELDS.items()
        for metadata, record in parse_source_records(awkward_tables, entity)
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [jobs.land_sales_exports])
def test_records_from_valid_sales_exports_land_with_ingestion_metadata(
    job, job_rows, awkward_tables
):
    expected = [
        metadata
        | {
            "order_id": scalar_or_none(record.get("order_id"), "string"),
            "order_item_id": (
                scalar_or_none(record.get("order_item_id"), "string")
                if entity is ORDER_ITEMS
                else None
            ),
            "order_date": scalar_or_none(record.get("order_date"), "timestamp"),
            "amount": scalar_or_none(record.get(amount_field), "double"),
        }
        for entity, amount_field in AMOUNT_FIELDS.items()
        for metadata, record in parse_source_records(awkward_tables, entity)
    ]
    assert_same_rows(job_rows(job), expected)
