"""Schema inference and drift detection for landed JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, lit, when

from tillhouse.sources.entities import Entity, json_key
from tillhouse.sources.json_forms import (
    is_array_sql,
    is_object_sql,
    extract_json_sql,
    cast_scalar_sql,
    with_parsed_json,
)

# In order of precedence. Every bigint is also a valid double; the other types are mutually exclusive.
SCALAR_TYPES = ("bigint", "double", "boolean", "timestamp", "date")
NESTED_TYPES = ("struct", "array")
TYPES = (*SCALAR_TYPES, *NESTED_TYPES, "string")


def with_members(lines: DataFrame) -> DataFrame:
    """Add ``members``, a map of each ``line``'s top-level fields, or null if it is not a single JSON object."""
    members = expr(extract_json_sql("map<string, variant>"))
    return with_parsed_json(lines, "line").withColumn("members", members).drop("json")


def type_index_sql(value: str) -> str:
    """Build SQL for the index of the first type in TYPES that a VARIANT matches, or null for JSON null."""
    index = {name: position for position, name in enumerate(TYPES)}
    return f"""CASE
        WHEN is_variant_null({value}) THEN NULL
        WHEN {is_object_sql(value)} THEN {index["struct"]}
        WHEN {is_array_sql(value)} THEN {index["array"]}
        WHEN schema_of_variant({value}) = 'STRING' THEN CASE
            WHEN NOT startswith(substr(CAST({value} AS string), 5), '-') THEN {index["string"]}
            WHEN {cast_scalar_sql(value, "timestamp")} IS NOT NULL THEN {index["timestamp"]}
            WHEN {cast_scalar_sql(value, "date")} IS NOT NULL THEN {index["date"]}
            ELSE {index["string"]} END
        WHEN schema_of_variant({value}) = 'BIGINT' THEN {index["bigint"]}
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN {index["boolean"]}
        ELSE {index["double"]}
    END"""


def infer_fields(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``field``, ``inferred_type`` and ``value_count`` for the ``members`` of each group.

    All records are scanned without sampling, so a single mismatched value widens a field: bigint
    to double, anything else to string. An all-null field is inferred as string.
    """
    values = records.select(*group_by, explode_outer("members").alias("field", "value"))
    value_types = values.where("field IS NOT NULL").select(
        *group_by, "field", expr(type_index_sql("value")).alias("form")
    )
    field_stats = value_types.groupBy(*group_by, "field").agg(
        F.min("form").alias("least"),
        F.max("form").alias("greatest"),
        count("form").alias("value_count"),
    )
    types_compatible = (col("least") == col("greatest")) | (
        col("greatest") == TYPES.index("double")
    )
    inferred_type = when(types_compatible, lit(list(TYPES))[col("greatest")]).otherwise(
        "string"
    )
    return field_stats.select(
        *group_by, "field", inferred_type.alias("inferred_type"), "value_count"
    )


def detect_schema_drift(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Infer the fields per ``entity`` and ``dt``, flagging those in the declared schema with ``is_declared``."""
    entity_lines = lines.where(col("entity").isin([entity.name for entity in entities]))
    declared_fields = ", ".join(
        f"'{entity.name}.{json_key(field)}'"
        for entity in entities
        for field in entity.declared
    )
    fields = infer_fields(with_members(entity_lines), ["entity", "dt"])
    return fields.withColumn(
        "is_declared", expr(f"entity || '.' || field IN ({declared_fields})")
    )
