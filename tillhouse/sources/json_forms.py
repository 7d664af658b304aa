"""Strict JSON parsing with type validation.

Spark's JSON reader is too permissive for ingestion: it accepts 42 as a string, "NaN" as a number and
a number as a timestamp, and ignores anything after the first value on a line. This module parses
text into a VARIANT, which preserves the JSON types, and accepts a value only if it has the JSON
representation of its declared type:

=========  =====================================================================================
string     a string
bigint     a number without fraction or exponent that fits 64 bits
double     any number
timestamp  a string like 2026-02-01T02:00:00, with up to six decimals and Z or an offset, else UTC
date       a string like 1990-5-3, zero padding optional
struct     an object
array      an array
=========  =====================================================================================

A UTC offset may be up to 18 hours.

Expressions are built as SQL strings, since a nested schema needs hundreds of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.sources.entities import Entity, json_key

# Matched against the text with a Z appended, so timestamps without a time zone default to UTC.
_TIMESTAMP = (
    r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d))Z?\z"
)
_DATE = r"^((?!0000)\d{4}-\d\d?-\d\d?)\z"

BLANK = "blank"
IS_BLANK = r"line RLIKE r'^[ \t]*\z'"


def cast_scalar_sql(variant_sql: str, type_name: str) -> str:
    """Build SQL that casts a VARIANT to a scalar type, or gives null if its JSON representation does not match."""
    text_sql = f"CAST({variant_sql} AS string)"
    schema_sql = f"schema_of_variant({variant_sql})"
    match type_name:
        case "timestamp":
            return f"try_cast(regexp_extract({text_sql} || 'Z', r'{_TIMESTAMP}') AS timestamp)"
        case "date":
            return f"try_cast(regexp_extract({text_sql}, r'{_DATE}') AS date)"
        case "double":
            type_check = f"left({schema_sql}, 6) IN ('BIGINT', 'DECIMA', 'DOUBLE')"
        case _:
            type_check = f"{schema_sql} = '{type_name.upper()}'"
    return f"CASE WHEN {type_check} THEN CAST({variant_sql} AS {type_name}) END"


def is_object_sql(variant_sql: str) -> str:
    return f"(try_cast({variant_sql} AS struct<_: variant>) IS NOT NULL)"


def is_array_sql(variant_sql: str) -> str:
    return f"(try_cast({variant_sql} AS array<struct<_: variant>>) IS NOT NULL)"


def with_parsed_json(df: DataFrame, text_sql: str) -> DataFrame:
    """Add a ``json`` column for ``extract_json_sql``, null unless ``text_sql`` holds exactly one JSON value.

    The parser stops after the first value, so the text is wrapped in an array with its own hash to
    detect trailing content. The hash is the second element only if the text is a single value.
    """
    wrapped_json = expr(
        f"try_parse_json(concat('[', {text_sql}, ',', xxhash64({text_sql}), ']'))"
    )
    validated_json = expr(
        f"if(try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64({text_sql}), _wrapped, NULL)"
    )
    return (
        df.withColumn("_wrapped", wrapped_json)
        .withColumn("json", validated_json)
        .drop("_wrapped")
    )


def extract_json_sql(type_name: str, path: str = "") -> str:
    """Build SQL that extracts a path such as '.users' from ``json``, or gives null if it cannot be cast."""
    return f"try_variant_get(json, '$[0]{path}', '{type_name}')"


def _variant_schema_ddl(data_type: DataType) -> str:
    """Build DDL for the declared type, with JSON keys as field names and VARIANT for every scalar."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{json_key(f)}: {_variant_schema_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema_ddl(data_type.elementType)}>"
    return "variant"


def _cast_to_declared_sql(value_sql: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts a value from ``outline`` to its declared type. Mismatched scalars become null."""
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{f.name}', {_cast_to_declared_sql(f'{value_sql}.{json_key(f)}', f.dataType, depth)}"
            for f in data_type
        )
        return f"CASE WHEN {value_sql} IS NOT NULL THEN named_struct({', '.join(field_exprs)}) END"
    if isinstance(data_type, ArrayType):
        element = f"element{depth}"
        return f"transform({value_sql}, {element} -> {_cast_to_declared_sql(element, data_type.elementType, depth + 1)})"
    return cast_scalar_sql(value_sql, data_type.simpleString())


def _is_missing_sql(path: str) -> str:
    return f"try_variant_get(json, '$[0]{path}', 'string') IS NULL"


def _fields_cast_losslessly_sql(
    prefix: str, path: str, schema: StructType, depth: int = 0
) -> str:
    return " AND ".join(
        _is_lossless_cast_sql(
            f"{prefix}{f.name}", f"{path}.{json_key(f)}", f.dataType, depth
        )
        for f in schema
    )


def _is_lossless_cast_sql(
    cast_sql: str, path: str, data_type: DataType, depth: int
) -> str:
    """Build a SQL predicate that checks that every null in ``cast_sql`` is missing or null in the source JSON."""
    nested_check = "true"
    if isinstance(data_type, StructType):
        nested_check = _fields_cast_losslessly_sql(
            f"{cast_sql}.", path, data_type, depth
        )
    elif isinstance(data_type, ArrayType):
        element = f"element{depth}"
        index = f"index{depth}"
        element_check = _is_lossless_cast_sql(
            element, f"{path}[' || {index} || ']", data_type.elementType, depth + 1
        )
        nested_check = f"NOT array_contains(transform({cast_sql}, ({element}, {index}) -> {element_check}), false)"
    return f"if({cast_sql} IS NULL, {_is_missing_sql(path)}, {nested_check})"


def with_declared_fields(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse ``line`` into one column per declared field, null where the field is missing or has the wrong type.

    Also adds ``json`` and ``outline``, a struct of uncast values that is null unless the line is a JSON object.
    """
    parsed_df = with_parsed_json(lines_df, "line").withColumn(
        "outline", expr(extract_json_sql(_variant_schema_ddl(entity.declared)))
    )
    field_exprs = (
        f"{_cast_to_declared_sql(f'outline.{json_key(f)}', f.dataType)} AS {f.name}"
        for f in entity.declared
    )
    return parsed_df.selectExpr("*", *field_exprs)


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each ``line`` into its declared fields and add a rejection ``reason``, null for valid lines.

    The reason is the first match among 'blank', 'malformed', 'not_object', 'missing_key'
    (the entity key or ingestion_ts) and 'bad_type'. Undeclared fields never cause a rejection.
    Raw text is preserved only for lines with a reason.
    """
    missing_key_checks = (
        f"{key} IS NULL AND {_is_missing_sql(f'.{key}')}"
        for key in (entity.key, "ingestion_ts")
    )
    reason_sql = f"""CASE
        WHEN {IS_BLANK} THEN '{BLANK}'
        WHEN json IS NULL THEN 'malformed'
        WHEN outline IS NULL THEN 'not_object'
        WHEN {" OR ".join(missing_key_checks)} THEN 'missing_key'
        WHEN NOT ({_fields_cast_losslessly_sql("", "", entity.declared)}) THEN 'bad_type'
    END"""
    # The explode generator blocks predicate pushdown. A filter on a plain column would be
    # pushed down and reparse the line for every field.
    validated_df = with_declared_fields(lines_df, entity).withColumn(
        "reason", explode(array(expr(reason_sql)))
    )
    return validated_df.withColumn("line", expr("if(reason IS NULL, NULL, line)")).drop(
        "json", "outline"
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NULL")


def bad_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the lines to quarantine, with their raw text. Blank lines are neither loaded nor quarantined."""
    return parsed_df.where(col("reason") != BLANK).select(
        "line_id", "dt", "reason", "line", *extra_columns
    )
