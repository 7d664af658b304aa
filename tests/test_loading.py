"""Test landing and loading across multiple runs. All JSON, including malformed lines, is synthetic."""

import json

import pytest

from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tests.support.rows import at, day, write_landing_file
from tests.support.strict_json import validate_line
from tillhouse.operators.latest import get_latest_rows
from tillhouse.session import default_settings, create_local_df
from tillhouse.sources.autodetect import load_autodetected
from tillhouse.sources.bronze import BronzeStore
from tillhouse.sources.documents import (
    land_documents,
    read_documents,
    get_document_quarantine,
)
from tillhouse.sources.entities import ORDERS, PRODUCTS, USERS
from tillhouse.sources.exports import Exports
from tillhouse.sources.json_forms import good_lines, parse_lines
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.retention import find_expired_folders
from tillhouse.storage.table import StoredTable


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def zone(spark, landing):
    return LandingZone(spark, str(landing))


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a ``BronzeStore`` factory. Each call simulates a new process that only has persisted state."""
    return lambda: BronzeStore(spark, str(tmp_path / "warehouse"))


def record(**fields):
    return json.dumps(fields | {"ingestion_ts": "2026-02-02T02:00:00"})


def values(df, column):
    return sorted(row[column] for row in df.select(column).collect())


@pytest.mark.parametrize("entity", [USERS, PRODUCTS], ids=str)
def test_nested_records_are_typed_at_every_depth(spark, awkward_dir, entity):
    lines_df = Exports(spark, awkward_dir).landing_lines.where(f"entity = '{entity}'")
    validation_results = [
        validate_line(row["line"], entity) for row in as_dicts(lines_df)
    ]
    parsed_df = good_lines(parse_lines(lines_df, entity)).select(entity.columns)
    assert_same_rows(
        parsed_df, [result for result in validation_results if isinstance(result, dict)]
    )


def test_each_file_is_loaded_once_across_restarts_and_backfills(
    open_store, zone, landing
):
    write_landing_file(
        landing,
        ORDERS,
        "2026-02-01",
        record(order_id="a"),
        record(order_id="a"),
        "cut {",
    )
    write_landing_file(landing, ORDERS, "2026-02-02", record(order_id="b"))
    open_store().load(zone, ORDERS, through=day("2026-02-01"))
    assert values(open_store().orders, "order_id") == ["a", "a"]

    write_landing_file(
        landing, ORDERS, "2026-02-01", record(order_id="c"), name="late.json"
    )
    open_store().load(zone, ORDERS)
    revision = open_store().revision
    open_store().load(zone, ORDERS)

    store = open_store()
    assert store.revision == revision
    assert values(store.orders, "order_id") == ["a", "a", "b", "c"]
    assert values(store.quarantine[ORDERS].read(), "line") == ["cut {"]
    assert values(store.load_log(), "rows_in_table") == [2, 3, 4]


def test_load_that_fails_before_commit_is_retried_without_duplicates(
    open_store, zone, landing, monkeypatch
):
    write_landing_file(
        landing,
        ORDERS,
        "2026-02-01",
        record(order_id="a"),
        "cut {",
        name="a name+with 100% odd signs.json",
    )
    failing_store = open_store()
    monkeypatch.setattr(
        failing_store.stored[ORDERS],
        "replace_partitions",
        lambda *args, **kwargs: 1 / 0,
    )
    with pytest.raises(ZeroDivisionError):
        failing_store.load(zone, ORDERS)

    store = open_store()
    assert store.orders.isEmpty()
    store.load(zone, ORDERS)
    assert values(store.orders, "order_id") == ["a"]
    assert values(store.quarantine[ORDERS].read(), "line") == ["cut {"]


def test_stale_or_malformed_extract_does_not_overwrite_table(open_store, zone, landing):
    write_landing_file(landing, PRODUCTS, "2026-02-05", record(id=5))
    open_store().load(zone, PRODUCTS)
    write_landing_file(landing, PRODUCTS, "2026-02-01", record(id=1))
    write_landing_file(landing, PRODUCTS, "2026-02-09", "service unavailable")
    open_store().load(zone, PRODUCTS)
    assert values(open_store().products, "id") == [5]


def test_late_arriving_file_is_added_to_its_extract(open_store, zone, landing):
    write_landing_file(landing, PRODUCTS, "2026-02-05", record(id=1), "cut {")
    open_store().load(zone, PRODUCTS)
    write_landing_file(
        landing, PRODUCTS, "2026-02-05", record(id=2), name="second.json"
    )
    open_store().load(zone, PRODUCTS)
    assert values(open_store().products, "id") == [1, 2]
    assert values(open_store().quarantine[PRODUCTS].read(), "line") == ["cut {"]


def test_landing_rerun_overwrites_only_its_partition_and_preserves_nested_fields(
    spark, tmp_path, zone, landing
):
    user = {
        "id": 1,
        "height": 2.0,
        "address": {"coordinates": {"lat": -1.5}},
        "tags": ["é", None],
        "role": None,
    }
    source_dir = tmp_path / "fetched"

    def land_partitions(run_time, dates_sql):
        documents_df = read_documents(spark, f"{source_dir}/users").where(
            f"dt IN ({dates_sql})"
        )
        land_documents(documents_df, USERS, zone, str(tmp_path), at(run_time))

    def read_partition(dt):
        texts = (
            file.read_text() for file in (landing / "users" / f"dt={dt}").glob("part-*")
        )
        return [
            json.loads(line) for text in texts for line in text.splitlines() if line
        ]

    write_landing_file(
        source_dir,
        USERS,
        "2026-02-01",
        json.dumps({"users": [user, user | {"source": "old"}]}, indent=2),
    )
    write_landing_file(
        source_dir, USERS, "2026-02-02", json.dumps({"users": [{"id": 2}]})
    )
    land_partitions("2026-02-03", "'2026-02-01', '2026-02-02'")
    write_landing_file(source_dir, USERS, "2026-02-02", '{"users": [{"id"')
    land_partitions("2026-02-04", "'2026-02-02'")

    expected_user = user | {
        "source": "catalog_api",
        "ingestion_ts": "2026-02-03T00:00:00+00:00",
    }
    assert read_partition("2026-02-01") == [expected_user, expected_user]
    assert all(
        isinstance(line["height"], float) for line in read_partition("2026-02-01")
    )
    assert read_partition("2026-02-02") == []
    assert values(
        get_document_quarantine(spark, str(tmp_path), USERS).read(), "body"
    ) == ['{"users": [{"id"']


def test_landing_and_loading_a_partition_is_idempotent(spark, open_store, zone):
    texts = (record(order_id="a"), "cut {")
    snapshots = []
    lines_df = create_local_df(
        spark, [(day("2026-02-01"), text) for text in texts], "dt date, line string"
    )
    for num_files in (1, 2):
        zone.write(ORDERS, lines_df.repartition(num_files))
        open_store().load(zone, ORDERS)
        snapshots.append(as_dicts(open_store().orders))
    assert len(snapshots[0]) == 1 and snapshots[0] == snapshots[1]
    assert values(open_store().quarantine[ORDERS].read(), "line") == ["cut {"]
    assert values(open_store().load_log(), "rows_in_table") == [1]


def test_modified_file_replaces_its_partition(open_store, zone, landing):
    write_landing_file(
        landing, ORDERS, "2026-02-01", record(order_id="a"), record(order_id="b")
    )
    write_landing_file(landing, ORDERS, "2026-02-02", record(order_id="d"))
    open_store().load(zone, ORDERS)
    write_landing_file(
        landing, ORDERS, "2026-02-01", record(order_id="a"), record(order_id="c")
    )
    open_store().load(zone, ORDERS)
    assert values(open_store().orders, "order_id") == ["a", "c", "d"]
    assert values(open_store().withdrawn(ORDERS), "order_id") == ["b"]


def test_late_arriving_file_is_appended_to_partition_past_retention(
    spark, open_store, zone, landing, tmp_path
):
    write_landing_file(landing, ORDERS, "2026-01-01", record(order_id="old"))
    open_store().load(zone, ORDERS)
    purged_zone = LandingZone(spark, f"{tmp_path}/later")
    for dt, order_id in [
        ("2026-03-01", "new"),
        ("2026-01-01", "straggler"),
        ("2026-01-01", "corrected"),
    ]:
        write_landing_file(tmp_path / "later", ORDERS, dt, record(order_id=order_id))
        open_store().load(purged_zone, ORDERS)
    assert values(open_store().orders, "order_id") == ["corrected", "new", "old"]


@pytest.mark.parametrize("largest", range(3))
def test_ties_resolve_to_last_date_file_and_line_regardless_of_file_size(
    spark, open_store, zone, landing, largest
):
    for file_index, (dt, name) in enumerate(
        [("2026-02-01", "z.json"), ("2026-02-02", "a.json"), ("2026-02-02", "b.json")]
    ):
        filler = [record(order_id="tied", currency="filler")] * (
            200 if file_index == largest else 1
        )
        write_landing_file(
            landing,
            ORDERS,
            dt,
            *filler,
            record(order_id="tied", currency=name),
            name=name,
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        open_store().load(zone, ORDERS)
    assert values(
        get_latest_rows(open_store().orders, "order_id", ["currency"]), "currency"
    ) == ["b.json"]


def test_150_mb_export_lands_all_records(spark, tmp_path, zone):
    element = json.dumps({"order_id": "a", "note": "x" * 5000})
    write_landing_file(
        tmp_path / "fetched", ORDERS, "2026-02-01", f"[{','.join([element] * 30_000)}]"
    )
    land_documents(
        read_documents(spark, f"{tmp_path}/fetched/orders"),
        ORDERS,
        zone,
        str(tmp_path),
        at("2026-02-02"),
    )
    assert zone.read(ORDERS).where("line LIKE '%store_feed%'").count() == 30_000
    assert get_document_quarantine(spark, str(tmp_path), ORDERS).read().isEmpty()


def test_folders_older_than_30_days_expire(zone, landing):
    for dt in ("2026-02-03", "2026-02-04", "2026-04-01"):
        write_landing_file(landing, ORDERS, dt, "{}")
    assert find_expired_folders(zone, [ORDERS, USERS], day("2026-03-06")) == [
        f"file:{landing}/orders/dt=2026-02-03"
    ]


@pytest.fixture
def detected_tables(spark, tmp_path):
    return [
        StoredTable(spark, str(tmp_path / name), partition_by="dt")
        for name in ("table", "quarantine")
    ]


def test_schema_evolution_adds_and_widens_columns_without_losing_rows(
    detected_tables, zone, landing
):
    table, quarantine = detected_tables
    daily_batches = [
        (
            '{"id": 1, "amount": 2, "note": null, "order": "2026-02-01T01:00:00.5+05:30"}',
            "[]",
        ),
        (
            '{"id": 2, "amount": 3, "Gift Wrap": true, "ID": "clash", "box": {"size": 1}}',
        ),
        (
            '{"id": 3, "amount": 4.5, "note": "2026-2-1", "order": "soon", "box": {"size": 2, "colour": "red"}}',
        ),
    ]
    for day_of_month, lines in enumerate(daily_batches, start=1):
        write_landing_file(landing, ORDERS, f"2026-02-0{day_of_month}", *lines)
        load_autodetected(zone, ORDERS, table, quarantine)

    df = table.read()
    assert dict(df.dtypes) == {
        "dt": "date",
        "id": "bigint",
        "id_": "string",
        "amount": "double",
        "note": "date",
        "order": "string",
        "gift_wrap": "boolean",
        "box": "struct<size:bigint,colour:string>",
        "overflow": "map<string,variant>",
    }
    assert to_dict_by_key(df.drop("overflow"), "id", "amount") == {
        1: 2.0,
        2: 3.0,
        3: 4.5,
    }
    assert to_dict_by_key(df.drop("overflow"), "id", "gift_wrap") == {
        1: None,
        2: True,
        3: None,
    }
    assert to_dict_by_key(df.drop("overflow"), "id", "order") == {
        1: "2026-01-31T19:30:00.5Z",
        2: None,
        3: "soon",
    }
    boxes = to_dict_by_key(df.select("id", "box"), "id", "box")
    assert boxes == {
        1: None,
        2: {"size": 1, "colour": None},
        3: {"size": 2, "colour": "red"},
    }
    assert values(quarantine.read(), "line") == ["[]"]


def test_type_mismatches_are_quarantined_at_any_depth(detected_tables, zone, landing):
    table, quarantine = detected_tables
    valid_line = '{"quantity": 1, "reviews": [{"stars": 5, "on": "2026-02-01"}, null], "extra": {}}'
    invalid_lines = [
        '{"quantity": "two"}',
        '{"quantity": 1.5}',
        '{"reviews": [{"stars": true}]}',
        '{"reviews": {}}',
    ]
    write_landing_file(
        landing, ORDERS, "2026-02-01", *[valid_line] * 30, *invalid_lines
    )
    load_autodetected(zone, ORDERS, table, quarantine)
    invalid_lines.append('{"quantity": {"pairs": 1}}')
    write_landing_file(
        landing, ORDERS, "2026-02-02", invalid_lines[-1], '{"extra": {"gift": true}}'
    )
    load_autodetected(zone, ORDERS, table, quarantine)
    types = {
        "quantity": "bigint",
        "reviews": "array<struct<on:date,stars:bigint>>",
        "extra": "struct<gift:boolean>",
    }
    assert types.items() <= dict(table.read().dtypes).items()
    assert table.read().count() == 31
    assert values(quarantine.read().where("reason = 'bad_type'"), "line") == sorted(
        invalid_lines
    )


def test_fields_exceeding_max_fields_are_stored_in_overflow_map(
    detected_tables, zone, landing, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.autodetect.MAX_FIELDS", 2)
    table, quarantine = detected_tables
    expected = {n: {"box": {"size": n}, f"key{n}": n} for n in range(9)}
    write_landing_file(
        landing,
        ORDERS,
        "2026-02-01",
        *(json.dumps({"id": n} | overflow) for n, overflow in expected.items()),
    )
    load_autodetected(zone, ORDERS, table, quarantine)
    actual = to_dict_by_key(
        table.read().selectExpr("id", "to_json(overflow) AS rest"), "id", "rest"
    )
    assert {n: json.loads(overflow) for n, overflow in actual.items()} == expected
