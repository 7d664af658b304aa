"""DuckDB reference queries for the business rules."""

from tillhouse.functions.duckdb_sql import (
    LINES,
    ORDERS,
    PRODUCTS,
    USERS,
    cents,
    day,
    to_dollars,
    draw,
    divide_rounded,
)

REPRICED_LINES = f"""
WITH priced AS (
    SELECT l.*, p.price, {cents("p.price")} * quantity AS gross, gross * (100 - discount_pct) AS net
    FROM {LINES} l LEFT JOIN {PRODUCTS} p ON p.id = l.product_id)
SELECT order_item_id, product_id, price AS list_price, {to_dollars(divide_rounded("net", "100"))} AS new_final_price,
       {to_dollars(divide_rounded("(100 * gross - net)", "100"))} AS new_discount_amount,
       {to_dollars(f"{divide_rounded('net', '100')} - {cents('final_price')}")} AS price_change
FROM priced"""

PROMOTION_DISCOUNTS = f"""
SELECT order_item_id,
       CASE strftime({day("order_date")}, '%m-%d') WHEN '11-25' THEN 'black_friday' WHEN '12-25' THEN 'christmas'
       END AS promotion,
       CAST(CASE promotion WHEN 'black_friday' THEN 20 WHEN 'christmas' THEN 15 ELSE 0 END AS BIGINT) AS extra_discount,
       discount_pct - extra_discount AS base_discount_pct,
       {to_dollars(divide_rounded(f"({cents('unit_price')} * quantity * extra_discount)", "100"))} AS promotion_cost
FROM {LINES}"""

# Rates are rounded to ten decimal places and scaled to integers.
CONVERTED_ORDERS = f"""
WITH quoted AS (
    SELECT o.*, (SELECT arg_max(q.rate, q.fetched_at) FROM fx_rates q
                 WHERE q.currency = o.currency AND q.rate > 0
                   AND {day("q.fetched_at")} = {day("o.order_date")}) AS quote
    FROM {ORDERS} o),
rated AS (
    SELECT *,
           CASE currency WHEN 'USD' THEN 1 WHEN 'EUR' THEN coalesce(quote, 0.92) WHEN 'LKR' THEN coalesce(quote, 310)
           END AS rate,
           CASE WHEN currency = 'USD' THEN 'fixed' WHEN currency IN ('EUR', 'LKR')
                THEN if(quote IS NULL, 'fallback', 'quote') END AS rate_source,
           CAST(CAST(rate AS DECIMAL(25, 10)) * 10000000000 AS HUGEINT) AS scaled_rate,
           {cents("total_amount_local")} * 10000000000 AS scaled_total
    FROM quoted)
SELECT order_id, currency, rate, rate_source, {to_dollars(divide_rounded("scaled_total", "scaled_rate"))} AS converted_usd,
       {to_dollars(f"{divide_rounded('scaled_total', 'scaled_rate')} - {cents('total_amount_usd')}")} AS difference_usd
FROM rated"""

RECONCILED_HEADERS = f"""
WITH summed AS (
    SELECT order_id, count(*) AS lines, sum({cents("unit_price")} * quantity * (100 - discount_pct)) AS net,
           sum({cents("unit_price")} * quantity * discount_pct) AS discount
    FROM {LINES} WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, coalesce(lines, 0) AS line_count, {to_dollars(divide_rounded("net", "100"))} AS lines_total,
       {to_dollars(divide_rounded("discount", "100"))} AS lines_discount, total_amount_local AS header_total,
       CASE WHEN ingestion_ts IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'
            WHEN abs({divide_rounded("net", "100")} - {cents("total_amount_local")}) <= 1 THEN 'match'
            ELSE 'mismatch' END AS status
FROM summed FULL JOIN {ORDERS} USING (order_id)"""

PRICE_TIERS = f"""
SELECT product_id, price, price_rank, if(price_rank <= n // 5, 'top', 'rest') AS tier,
       if(price_rank <= n // 5, 0.6 / (n // 5), 0.4 / (n - n // 5)) AS weight
FROM (SELECT id AS product_id, price, row_number() OVER (ORDER BY price DESC NULLS LAST, id) AS price_rank,
             count(*) OVER () AS n
      FROM {PRODUCTS})"""

VOLUME_AGAINST_CALENDAR = f"""
WITH actual AS (
    SELECT {day("order_date")} AS sale_date, count(*) AS orders FROM {ORDERS} WHERE order_date IS NOT NULL GROUP BY 1),
calendar AS (
    SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM actual),
compared AS (
    SELECT sale_date,
           CAST(floor(200 * if(isodow(sale_date) >= 6, 1.3, 1) * if(day(sale_date) >= 25, 1.2, 1)
                      * if(strftime(sale_date, '%m-%d') = '11-25', 3, 1)) AS BIGINT) AS expected_orders,
           coalesce(orders, 0) AS actual_orders
    FROM calendar LEFT JOIN actual USING (sale_date))
SELECT *,
       (actual_orders / sum(actual_orders) OVER ()) / (expected_orders / sum(expected_orders) OVER ()) AS volume_index
FROM compared"""

_SEGMENT = f"""CASE WHEN {draw("segment", "user_id")} < 0.2 THEN 'high'
                    WHEN {draw("segment", "user_id")} < 0.7 THEN 'medium' ELSE 'low' END"""
_PROBABILITY = "CAST(CASE segment WHEN 'high' THEN 0.7 WHEN 'medium' THEN 0.4 ELSE 0.15 END AS DOUBLE)"

CUSTOMER_SEGMENTS = f"""
SELECT id AS user_id, {_SEGMENT} AS segment, {_PROBABILITY} AS purchase_probability FROM {USERS}"""

ASSIGNED_CURRENCIES = f"""
SELECT order_id, currency AS booked_currency,
       CASE WHEN u <= 0.7 THEN 'USD' WHEN u <= 0.9 THEN 'EUR' ELSE 'LKR' END AS assigned_currency,
       currency IS DISTINCT FROM assigned_currency AS is_changed
FROM (SELECT *, {draw("currency", "order_id")} AS u FROM {ORDERS})"""

STRATIFIED_SAMPLE = f"""
SELECT order_id, user_id, segment, total_amount_usd, 1 / {_PROBABILITY} AS sample_weight
FROM (SELECT *, {_SEGMENT} AS segment FROM {ORDERS} WHERE user_id IS NOT NULL)
WHERE {draw("sample", "order_id")} < {_PROBABILITY}"""

EXPECTED_RETURNS = f"""
WITH rated AS (
    SELECT order_id, max(if(translate(category, 'ELECTRONICS', 'electronics') = 'electronics', 8, 5)) AS percent
    FROM {LINES} l LEFT JOIN {PRODUCTS} p ON p.id = l.product_id GROUP BY order_id)
SELECT order_id, percent / 100 AS return_rate,
       {to_dollars(divide_rounded(f"({cents('total_amount_usd')} * percent)", "100"))} AS expected_return_usd,
       coalesce(order_status = 'returned', false) AS is_returned
FROM {ORDERS} JOIN rated USING (order_id)"""
