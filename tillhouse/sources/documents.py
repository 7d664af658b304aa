"""Write fetched JSON documents to the landing zone as JSON lines with audit fields.

Users and products arrive as pages, ``{"<entity>": [records], ...}``. Orders and order lines
arrive as one array of records, usually indented over many lines.
"""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    xxhash64,
)

from tillhouse.functions.text import sql_literal
from tillhouse.sources.entities import Entity
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import StoredTable, collect_partition_values

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``<folder>/dt=<day>/`` as one row of ``dt``, ``doc_id`` and ``body``."""
    raw_df = spark.read.schema("value string, dt date").text(folder, wholetext=True)
    doc_id = xxhash64("_metadata.file_path").alias("doc_id")
    return raw_df.select("dt", doc_id, col("value").alias("body"))


def split_documents(documents: DataFrame, entity: Entity) -> DataFrame:
    """Explode documents into one row per object, with ``doc_id``, ``dt`` and the JSON text as ``record``.

    A document with no objects yields one row with a null record, which keeps the ``body`` if it is
    malformed. Records stay as strings because a VARIANT has a size limit and would serialise 2.0
    as 2. Two checks use the body's hash as a sentinel, since a body cannot contain its own hash:

    * A sentinel document is appended. The body is a single JSON value only if the sentinel parses second.
    * Strings that start with a brace are prefixed with the sentinel so they are not mistaken for objects.

    This is a single expression with one parse, because each extra step would hold a copy of the body.
    """
    escaped_body = r"""replace(replace(body, '"{', '"' || mark || '{'), r'"\u007', '"' || mark || r'\u007')"""
    doc_type = "array<string>"
    prefix = '["'
    suffix = '"]'
    path = ""
    if entity.full_extract:
        doc_type = f"struct<{entity}: {doc_type}>"
        prefix = f'{{"{entity}": ["'
        suffix = '"]}'
        path = f".{entity}"
    body_with_sentinel = f"concat('[', {escaped_body}, ',{prefix}', mark, '{suffix}]')"
    objects_sql = f"filter(parsed[0]{path}, text -> startswith(text, '{{'))"
    records_sql = f"""transform({objects_sql}, text -> (string(NULL) AS body, replace(text, '"' || mark, '"') AS record))"""
    rows_sql = f"""coalesce(
        transform(
            array(from_json({body_with_sentinel}, 'array<{doc_type}>', {STRICT_JSON_OPTIONS})),
            parsed -> if(get(get(parsed, 1){path}, 0) = mark, {records_sql}, NULL))[0],
        array((body AS body, string(NULL) AS record)))"""
    hashed_df = documents.withColumn("mark", xxhash64("body").cast("string"))
    return hashed_df.selectExpr("doc_id", "dt", f"inline_outer({rows_sql})")


def _drop_json_keys(json_column: str, keys: Iterable[str]) -> Column:
    """Drop the given top-level keys from the compact JSON object in ``json_column``.

    An object with any of the keys is rebuilt from its members' raw text to preserve number formatting.
    """
    keys_sql = ", ".join(map(sql_literal, keys))
    value_sql = "coalesce(if(schema_of_variant(value) = 'STRING', to_json(value), text), 'null')"
    members_sql = f"""map_zip_with(
        CAST(try_parse_json({json_column}) AS map<string, variant>),
        from_json({json_column}, 'map<string, string>'),
        (key, value, text) -> if(key IN ({keys_sql}), NULL, to_json(CAST(key AS variant)) || ':' || {value_sql}))"""
    rebuilt_json = f"'{{' || array_join(map_values({members_sql}), ',') || '}}'"
    has_any_key = f"arrays_overlap(json_object_keys({json_column}), array({keys_sql}))"
    return expr(f"coalesce(if({has_any_key}, {rebuilt_json}, NULL), {json_column})")


def stamp(json_column: str, source: str, run_time: datetime) -> Column:
    """Set the audit fields on the compact JSON object in ``json_column``, overwriting existing values."""
    audit_fields = {
        "source": source,
        "ingestion_ts": run_time.astimezone(UTC).isoformat(),
    }
    audit_suffix = json.dumps(audit_fields, separators=(",", ":")).removeprefix("{")
    record_prefix = regexp_replace(
        _drop_json_keys(json_column, audit_fields), r"\}\z", ","
    )
    return concat(regexp_replace(record_prefix, r"^\{,\z", "{"), lit(audit_suffix))


def land_documents(
    documents: DataFrame,
    entity: Entity,
    zone: LandingZone,
    root: str,
    run_time: datetime,
) -> None:
    """Write an entity's records to the landing zone and quarantine malformed documents under ``root``.

    Only the days present in ``documents`` are overwritten, in both the zone and the quarantine.
    """
    quarantine = get_document_quarantine(zone.spark, root, entity)
    # Rebalance so that the records of one very large document are processed and written by many tasks.
    with cached(
        split_documents(documents, entity).hint("rebalance", "doc_id", "record")
    ) as records:
        # Write a blank line for a document with no records so that its day is still overwritten.
        line = coalesce(stamp("record", entity.source, run_time), lit(""))
        zone.write(entity, records.select("dt", line.alias("line")))
        malformed_df = records.where("body IS NOT NULL").select("doc_id", "dt", "body")
        quarantine.replace_partitions(
            malformed_df, collect_partition_values(records, "dt")
        )


def get_document_quarantine(
    spark: SparkSession, root: str, entity: Entity
) -> StoredTable:
    """Return the quarantine table that stores the full text of malformed documents."""
    return StoredTable(
        spark, f"{root}/quarantine/documents/{entity.name}", partition_by="dt"
    )
