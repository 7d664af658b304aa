"""Pure-Python reference implementation of the loader's JSON validation, used to verify the Spark version."""

import json
import re
from datetime import UTC, date, datetime

from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.sources.entities import Entity, json_key

TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
DATE = re.compile(r"\d{4}-\d\d?-\d\d?", re.ASCII)


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def parse_or_none(text: str):
    try:
        return parse(text)
    except ValueError:
        return None


def scalar(value, type_name: str):
    """Convert a non-null JSON value to the named type. Raise ValueError on a type or format mismatch."""
    match type_name, value:
        case "boolean", bool():
            return value
        case _, bool():
            pass
        case ("string", str()) | ("struct", dict()) | ("array", list()):
            return value
        case "bigint", int() if -(2**63) <= value < 2**63:
            return value
        case "double", int() | float():
            return float(value)
        case "timestamp", str() if TIMESTAMP_PATTERN.fullmatch(value):
            timestamp = datetime.fromisoformat(value)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        case "date", str() if DATE.fullmatch(value):
            return date(*map(int, value.split("-")))
    raise ValueError(f"{value!r} is no {type_name}")


def scalar_or_none(value, type_name: str):
    try:
        return scalar(value, type_name)
    except ValueError:
        return None


def cast_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        members = scalar(value, "struct")
        return {
            field.name: cast_value(members.get(json_key(field)), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            cast_value(element, data_type.elementType)
            for element in scalar(value, "array")
        ]
    return scalar(value, data_type.simpleString())


def validate_line(text: str, entity: Entity) -> dict | str:
    """Return the typed record for a JSON line, or its rejection reason if invalid."""
    if not text.strip(" \t"):
        return "blank"
    try:
        value = parse(text)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    if value.get(entity.key) is None or value.get("ingestion_ts") is None:
        return "missing_key"
    try:
        return cast_value(value, entity.declared)
    except ValueError:
        return "bad_type"
