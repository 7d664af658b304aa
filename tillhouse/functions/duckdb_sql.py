"""SQL fragments for the DuckDB reference queries that reproduce each job's result.

The queries read the exports as views named after their tables. They favour clarity over speed,
share no code with the jobs, and provide the expected results for the tests.
"""


def day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def cents(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(20, 2)) * 100 AS HUGEINT)"


def to_dollars(amount_cents: str) -> str:
    return f"(CAST({amount_cents} AS DOUBLE) / 100)"


def divide_rounded(numerator: str, denominator: str) -> str:
    """Return SQL for division rounded to the nearest integer, with ties away from zero."""
    abs_quotient = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({abs_quotient}))"


def draw(salt: str, identifier: str) -> str:
    return f"(CAST('0x' || md5('{salt}:' || {identifier})[:8] AS BIGINT) / 4294967296)"


def before(table: str, cutoff: str | None) -> str:
    """Return SQL for rows ingested before the UTC ``cutoff`` date, or all rows if there is no cutoff."""
    return (
        f"(FROM {table} WHERE {day('ingestion_ts')} < DATE '{cutoff}')"
        if cutoff
        else table
    )


def latest(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingestion_ts DESC) = 1)"


def newest(table: str) -> str:
    return f"(FROM {table} QUALIFY ingestion_ts = max(ingestion_ts) OVER ())"


def latest_snapshot(table: str) -> str:
    """Return SQL for the latest snapshot, deduplicated by ``id``."""
    return latest(newest(table), "id")


def sales(cutoff: str | None = None) -> str:
    """Return SQL for order lines joined to their orders, with the allocated ``usd`` amount in cents."""
    line_total = f"sum({cents('l.final_price')}) OVER (PARTITION BY l.order_id)"
    allocated_cents = divide_rounded(
        f"({cents('total_amount_usd')} * {cents('final_price')})", "line_total"
    )
    return f"""(
        SELECT *, CASE WHEN coalesce(line_total, 0) = 0 THEN 0 ELSE {allocated_cents} END AS usd
        FROM (
            SELECT l.* EXCLUDE (order_date, source, ingestion_ts), l.ingestion_ts AS line_ts,
                   o.* EXCLUDE (order_id), {day("o.order_date")} AS sale_date, {line_total} AS line_total
            FROM {latest(before("raw_order_items", cutoff), "order_item_id")} l
            JOIN {latest(before("raw_orders", cutoff), "order_id")} o ON l.order_id = o.order_id))"""


def categorised_sales(cutoff: str | None = None) -> str:
    return f"""(
        SELECT s.*, coalesce(p.category, 'Unknown') AS category, p.title
        FROM {sales(cutoff)} s LEFT JOIN {latest_snapshot(before("product_extracts", cutoff))} p ON p.id = s.product_id)"""


ORDERS = latest("raw_orders", "order_id")
LINES = latest("raw_order_items", "order_item_id")
USERS = latest_snapshot("user_extracts")
PRODUCTS = latest_snapshot("product_extracts")

SALES_MEASURES = f"""count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items,
    {to_dollars("sum(usd)")} AS total_amount_usd"""
