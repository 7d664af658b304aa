"""Load landed JSON using an inferred schema instead of a declared one."""

from collections import Counter
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, expr, size, when

from tillhouse.functions.text import sql_literal
from tillhouse.session import create_local_df
from tillhouse.sources.detected import ARRAY_ELEMENT_KEY, Detected, all_of_sql
from tillhouse.sources.entities import Entity
from tillhouse.sources.inference import (
    NESTED_TYPES,
    TYPES,
    type_index_sql,
    with_members,
)
from tillhouse.sources.json_forms import IS_BLANK
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.ledger import Ledger
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import StoredTable, in_partitions

# The schema includes the most frequent fields up to this count and depth. The rest go to OVERFLOW_COLUMN.
MAX_FIELDS = 2000
MAX_DEPTH = 6
OVERFLOW_COLUMN = "overflow"

RESERVED_NAMES = frozenset({"dt", "write", OVERFLOW_COLUMN})


def get_detected_schema(table: StoredTable) -> Detected:
    """Return the table's inferred schema, or an empty struct if it has none yet."""
    return (
        Detected.from_json(table.state["detected"])
        if "detected" in table.state
        else Detected(type="struct")
    )


def _count_field_types(records: DataFrame) -> DataFrame:
    """Count the occurrences of each field ``path``, in total and per inferred type."""
    values = records.selectExpr("explode_outer(members) AS (key, value)").where(
        "key IS NOT NULL"
    )
    values = values.selectExpr(
        "array(key) AS path", "value", f"{type_index_sql('value')} AS form"
    )
    children_sql = f"""CASE form
        WHEN {TYPES.index("struct")} THEN map_entries(CAST(value AS map<string, variant>))
        WHEN {TYPES.index("array")} THEN transform(CAST(value AS array<variant>), v -> ('{ARRAY_ELEMENT_KEY}' AS key, v AS value))
    END"""
    # Each iteration flattens one more nesting level, keeping the existing rows but nulling their values.
    for _ in range(MAX_DEPTH - 1):
        values = values.selectExpr(
            "path", "form", f"inline_outer(array_prepend({children_sql}, NULL))"
        ).selectExpr(
            "if(key IS NULL, path, array_append(path, key)) AS path",
            "value",
            f"if(key IS NULL, form, {type_index_sql('value')}) AS form",
        )
    type_counts = array(
        *(count_if(col("form") == index) for index in range(len(TYPES)))
    )
    return values.groupBy("path").agg(
        count("*").alias("count"), type_counts.alias("forms")
    )


def _evolve_schema(schema: Detected, records: DataFrame) -> Detected:
    """Add fields and widen types to fit the records. Shallower fields take priority under the field limit."""
    known_paths, field_stats = schema.paths, {}
    fields = (
        _count_field_types(records)
        .orderBy(size("path"), desc("count"), "path")
        .take(2 * MAX_FIELDS)
    )
    for path, _, type_counts in fields:
        if tuple(path) in known_paths or (
            len(known_paths) < MAX_FIELDS
            and (len(path) == 1 or tuple(path[:-1]) in known_paths)
        ):
            known_paths.add(tuple(path))
            child_stats = field_stats
            for key in path:
                counts, child_stats = child_stats.setdefault(key, (Counter(), {}))
            counts += Counter(dict(zip(TYPES, type_counts)))
    return schema.evolved(Counter(), field_stats, RESERVED_NAMES)


def _apply_schema(records: DataFrame, schema: Detected) -> DataFrame:
    members = schema.members_in("members")
    covered_key_exprs = ["string(NULL)"]
    for key, (value, member) in zip(schema.members, members.items()):
        is_covered = (
            member.holds_sql(value, wholly=True)
            if member.type in (*NESTED_TYPES, None)
            else "true"
        )
        covered_key_exprs.append(f"if({is_covered}, {sql_literal(key)}, NULL)")
    with_overflow_keys = records.selectExpr(
        "*",
        f"array_except(map_keys(members), array({', '.join(covered_key_exprs)})) AS unheld",
    )
    return with_overflow_keys.selectExpr(
        "dt",
        f"if(size(unheld) > 0, map_filter(members, (key, value) -> array_contains(unheld, key)), NULL) AS {OVERFLOW_COLUMN}",
        *(
            f"{member.value_sql(value)} AS `{member.name}`"
            for value, member in members.items()
        ),
    )


def _store(
    df: DataFrame, schema: Detected, entity: Entity, table: StoredTable, ledger: Ledger
) -> None:
    stored_members = get_detected_schema(table).members
    state = {"days": ledger.with_pending_loaded(), "detected": asdict(schema)}
    redelivered_days = ledger.pending.keys() & ledger.entries.keys()
    types_changed = any(
        schema.members[key].stored_type != previous.stored_type
        for key, previous in stored_members.items()
    )
    if not types_changed and not entity.full_extract:
        table.replace_partitions(df, redelivered_days, **state)
        return
    if table.exists():
        widened_columns = (
            f"{schema.members[key].widening_sql(f'`{m.name}`', m)} AS `{m.name}`"
            for key, m in stored_members.items()
        )
        existing_df = (
            table.read()
            .where(~in_partitions("dt", redelivered_days))
            .selectExpr("dt", OVERFLOW_COLUMN, *widened_columns)
        )
        df = df.unionByName(existing_df, allowMissingColumns=True)
    if entity.full_extract:
        df = df.where(col("dt") == df.select(F.max("dt")).scalar())
    table.overwrite(df, **state)


def load_autodetected(
    zone: LandingZone,
    entity: Entity,
    table: StoredTable,
    quarantine: StoredTable,
    through: date | None = None,
) -> None:
    """Load new and changed days, optionally up to ``through``, into tables partitioned by ``dt``.

    Each field, at any depth, gets the most common type among its first values. Fields added by a
    later load are null in older rows. Once enough values need a wider type, the table is rewritten
    with that type. Other lines with type mismatches are quarantined, as are lines that are not JSON
    objects. A top-level field that the schema does not fully cover is preserved unchanged in the
    ``overflow`` map. A full extract overwrites the table.
    """
    ledger = Ledger.of(table, zone, entity, through)
    if not ledger.pending:
        return
    with cached(with_members(zone.read(entity, ledger.pending))) as lines:
        schema = _evolve_schema(get_detected_schema(table), lines)
        matches_schema = all_of_sql(
            [
                member.holds_sql(value)
                for value, member in schema.members_in("members").items()
            ]
        )
        reason = f"CASE WHEN members IS NULL THEN 'not_object' WHEN NOT {matches_schema} THEN 'bad_type' END"
        validated_df = lines.where(f"NOT {IS_BLANK}").withColumn("reason", expr(reason))
        rejected_df = validated_df.where("reason IS NOT NULL").select(
            "line_id", "dt", "reason", "line"
        )
        quarantine.replace_partitions(rejected_df, ledger.pending)
        _store(
            _apply_schema(validated_df.where("reason IS NULL"), schema),
            schema,
            entity,
            table,
            ledger,
        )


def profile_columns(table: StoredTable) -> DataFrame:
    """Return the stored type, row count and non-null count of each detected column.

    ``first_dt`` is the earliest stored day with a non-null value, which identifies fields added later.
    """
    names = [member.name for member in get_detected_schema(table).members.values()]
    if not names:
        schema = "column_name string, data_type string, row_count long, value_count long, first_dt date"
        return create_local_df(table.spark, [], schema)
    types = dict(table.read().dtypes)
    column_structs = ", ".join(
        f"('{name}', '{types[name]}', `{name}` IS NOT NULL)" for name in names
    )
    unpivoted_df = table.read().selectExpr(
        "dt", f"inline(array({column_structs})) AS (column_name, data_type, filled)"
    )
    return unpivoted_df.groupBy("column_name", "data_type").agg(
        count("*").alias("row_count"),
        count_if("filled").alias("value_count"),
        F.min(when(col("filled"), col("dt"))).alias("first_dt"),
    )
