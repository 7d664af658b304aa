"""End-to-end CLI tests, from source documents to validated gold views. All records are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support.compare import as_dicts, assert_same_rows, run_sql
from tests.support.rows import day, write_landing_file
from tillhouse.cli import main
from tillhouse.jobs import get_all_jobs
from tillhouse.models.duckdb_sql import CUSTOMER_DIMENSION
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS, PRODUCTS, USERS

DOCUMENTS = {
    USERS: {"users": [{"id": 1, "email": "one@example.test"}]},
    PRODUCTS: {"products": [{"id": 1, "category": "tools"}]},
    ORDERS: [
        {
            "order_id": "a",
            "user_id": 1,
            "order_date": "2026-02-01T10:00:00",
            "total_amount_usd": 12.5,
        }
    ],
    ORDER_ITEMS: [
        {
            "order_item_id": "a-1",
            "order_id": "a",
            "product_id": 1,
            "quantity": 2,
            "final_price": 11.5,
        }
    ],
}


def test_builds_validated_gold_views_from_source_documents(spark, tmp_path, capsys):
    def run_cli(command, *args):
        return main([command, "--warehouse", f"{tmp_path}/warehouse", *args], spark)

    landing_args = ("--landing", f"{tmp_path}/landing")
    document_args = ("--documents", f"{tmp_path}/fetched", "--day", "2026-02-01")
    for entity, document in DOCUMENTS.items():
        write_landing_file(
            tmp_path / "fetched", entity, "2026-02-01", json.dumps(document, indent=2)
        )

    assert (
        run_cli("land", *landing_args, *document_args, "--at", "2026-02-02T02:00") == 0
    )
    assert run_cli("nightly", *landing_args, "--strict", "--prefix", "cli_") == 0
    assert as_dicts(spark.table("cli_gold.daily_kpis")) == [
        {
            "sale_date": day("2026-02-01"),
            "total_orders": 1,
            "total_items": 2,
            "total_amount_usd": 12.5,
        }
    ]
    assert "PASS: 0 of 54 rules failed" in capsys.readouterr().out

    assert run_cli("nightly", *landing_args, "--prefix", "cli_") == 0
    assert "built" not in capsys.readouterr().out

    assert run_cli("freshness", "--at", "2026-02-04T02:00") == 0
    assert run_cli("freshness", "--at", "2026-02-04T02:01") == 1

    write_landing_file(
        tmp_path / "landing",
        ORDERS,
        "2026-02-02",
        '{"order_id": "a", "ingestion_ts": "2026-02-03T02:00:00"}',
    )
    assert run_cli("load", *landing_args, "--prefix", "cli_") == 0
    assert spark.table("cli_silver.stg_orders").count() == 2
    assert run_cli("test", "--select", "bronze") == 1
    assert "failed   orders.order_id unique: 1" in capsys.readouterr().out

    assert run_cli("expired", *landing_args, "--at", "2026-03-04") == 0
    assert (
        len(capsys.readouterr().out.split())
        == len(list(tmp_path.glob("landing/*/dt=2026-02-01")))
        == 4
    )


def test_selective_builds_of_imported_history_have_no_drift(
    spark, awkward_dir, tmp_path, capsys
):
    def run_cli(command, *args):
        return main([command, "--warehouse", str(tmp_path), *args], spark)

    build_args = ("build", "--prefix", "adopted_", "--no-tests", "--run-id", "first")
    assert run_cli("adopt", "--exports", awkward_dir) == 0
    assert run_cli(*build_args, "--select", "dim_customers", "dim_products") == 0
    assert_same_rows(
        spark.table("adopted_gold.dim_customers"),
        run_sql(CUSTOMER_DIMENSION, awkward_dir),
    )

    assert run_cli(*build_args, "--select", "dim_products+") == 0
    assert "resumed  dim_products" in capsys.readouterr().out
    assert run_cli("drift") == 0


def test_job_command_writes_output(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "dim_date",
                "--exports",
                awkward_dir,
                "--output",
                f"{tmp_path}/days",
            ],
            spark,
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/days").where("date_day = '2024-02-29'").count()
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    ["job unknown --exports x", "build --warehouse x --select platinum", "load"],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in job_docs] == []
