"""DuckDB SQL equivalents of the exact (non-approximate) reports."""

from tillhouse.functions.duckdb_sql import (
    LINES,
    ORDERS,
    PRODUCTS,
    SALES_MEASURES,
    USERS,
    categorised_sales,
    cents,
    day,
    to_dollars,
    sales,
)

KPI_TRENDS = f"""
WITH daily AS (
    SELECT sale_date, count(DISTINCT order_id) AS orders, sum(usd) AS usd
    FROM {sales()} WHERE sale_date IS NOT NULL GROUP BY sale_date),
days AS (
    SELECT sale_date, coalesce(orders, 0) AS total_orders, coalesce(usd, 0) AS revenue
    FROM (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
          FROM daily)
    LEFT JOIN daily USING (sale_date))
SELECT sale_date, total_orders, {to_dollars("revenue")} AS revenue_usd,
       {to_dollars("revenue")} / nullif(total_orders, 0) AS avg_order_usd,
       {to_dollars("sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING)")} AS revenue_7d,
       {to_dollars("sum(revenue) OVER (PARTITION BY date_trunc('month', sale_date) ORDER BY sale_date)")} AS revenue_mtd,
       {to_dollars("revenue - lag(revenue, 7) OVER (ORDER BY sale_date)")} AS change_vs_last_week
FROM days"""

MONTHLY_CATEGORY_PERFORMANCE = f"""
WITH months AS (
    SELECT date_trunc('month', sale_date) AS month, category, coalesce(sum(usd), 0) AS revenue,
           coalesce(sum(usd) FILTER (order_status = 'returned'), 0) AS returned
    FROM {categorised_sales()} WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT strftime(m.month, '%Y-%m') AS year_month, m.category, {to_dollars("m.revenue")} AS revenue_usd,
       {to_dollars("m.returned")} AS returned_usd,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.month), 0) AS revenue_share,
       CAST(rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC) AS INTEGER) AS revenue_rank,
       {to_dollars("previous.revenue")} AS previous_revenue_usd
FROM months m LEFT JOIN months previous
  ON previous.category = m.category AND previous.month = m.month - INTERVAL 1 MONTH"""

SALES_CUBE = f"""
SELECT year_month, category, state, {SALES_MEASURES}
FROM (SELECT s.*, coalesce(strftime(sale_date, '%Y-%m'), 'Unknown') AS year_month,
             coalesce(u.address.state, 'Unknown') AS state
      FROM {categorised_sales()} s LEFT JOIN {USERS} u ON u.id = s.user_id)
GROUP BY CUBE (year_month, category, state) HAVING count(*) > 0"""

BEST_SELLERS = f"""
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY coalesce(sum(usd), 0) DESC, product_id) AS INTEGER)
           AS position,
       product_id, title, {to_dollars("coalesce(sum(usd), 0)")} AS revenue_usd,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT order_id) AS total_orders
FROM {categorised_sales()} WHERE product_id IS NOT NULL GROUP BY category, product_id, title
QUALIFY position <= 10"""

PROMOTION_LIFT = f"""
WITH facts AS (FROM {categorised_sales()}),
promotions AS (
    SELECT DISTINCT sale_date AS promo_date, if(month(sale_date) = 11, 'black_friday', 'christmas') AS promotion
    FROM facts WHERE strftime(sale_date, '%m-%d') IN ('11-25', '12-25'))
SELECT promo_date, category, promotion,
       CAST(coalesce(sum(quantity) FILTER (sale_date = promo_date), 0) AS BIGINT) AS promo_units,
       coalesce(sum(quantity) FILTER (sale_date < promo_date), 0) / 4 AS baseline_units,
       if(baseline_units > 0, promo_units / baseline_units, NULL) AS lift
FROM promotions JOIN facts ON promo_date - sale_date IN (0, 7, 14, 21, 28)
GROUP BY promo_date, category, promotion"""

_ATTRIBUTABLE_ORDERS = f"""(
    SELECT *, {day("order_date")} AS sale_date, coalesce({cents("total_amount_usd")}, 0) AS usd
    FROM {ORDERS} WHERE user_id IS NOT NULL AND order_date IS NOT NULL)"""

BUYER_MEASURES = f"""
SELECT user_id, count(*) AS order_count, {to_dollars("sum(usd)")} AS spend_usd,
       CAST(max(max(sale_date)) OVER () - max(sale_date) AS INTEGER) AS recency_days
FROM {_ATTRIBUTABLE_ORDERS} GROUP BY user_id"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT user_id, CAST(max(max(sale_date)) OVER () - max(sale_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, {to_dollars("sum(usd)")} AS spend_usd
    FROM {_ATTRIBUTABLE_ORDERS} WHERE order_status = 'completed' GROUP BY user_id)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend_usd) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM {_ATTRIBUTABLE_ORDERS}),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
       {to_dollars("sum(usd)")} AS revenue_usd
FROM placed JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE held AS (
    SELECT id, 'email:' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz'), '') AS contact FROM user_extracts
    UNION SELECT id, 'phone:' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM user_extracts),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (contact)),
reach(user_id, other) AS (
    SELECT id, id FROM user_extracts
    UNION SELECT user_id, b FROM reach JOIN links ON a = other)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id"""

REVIEW_SUMMARY = f"""
WITH reviews AS (
    SELECT id, count(*) AS reviews, avg(review.rating) AS avg_stars, count(*) FILTER (review.rating <= 2) AS low,
           max(review.date) AS last_review_at
    FROM (SELECT DISTINCT id, unnest(reviews) AS review FROM {PRODUCTS}) WHERE review IS NOT NULL GROUP BY id)
SELECT id AS product_id, CAST(coalesce(r.reviews, 0) AS INTEGER) AS review_count, avg_stars,
       CAST(coalesce(low, 0) AS INTEGER) AS low_reviews, last_review_at, rating AS listed_rating,
       list_sort(list_distinct(coalesce(tags, []))) AS tag_list
FROM {PRODUCTS} LEFT JOIN reviews r USING (id)"""

STOCK_COVER = f"""
SELECT p.id AS product_id, stock, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_28d,
       stock * 28 / sum(quantity) AS days_of_cover
FROM {PRODUCTS} p LEFT JOIN {sales()} s
  ON s.product_id = p.id AND quantity > 0 AND {day("p.ingestion_ts")} - sale_date BETWEEN 1 AND 28
GROUP BY p.id, stock"""

_BASKET_ITEMS = f"SELECT DISTINCT order_id, product_id FROM {LINES} WHERE order_id IS NOT NULL AND product_id IS NOT NULL"

BOUGHT_TOGETHER = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_BASKET_ITEMS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE members AS ({_BASKET_ITEMS}),
totals AS (SELECT count(DISTINCT order_id) AS n, greatest(10, ceil(n / 10000)) AS threshold FROM members),
held AS (
    (SELECT order_id, [product_id] AS product_ids FROM members
     QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT threshold FROM totals))
    UNION ALL
    (SELECT h.order_id, list_append(h.product_ids, m.product_id)
     FROM held h JOIN members m ON m.order_id = h.order_id AND m.product_id > h.product_ids[-1]
     QUALIFY count(*) OVER (PARTITION BY h.product_ids, m.product_id) >= (SELECT threshold FROM totals)))
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS order_count,
       count(*) / (SELECT n FROM totals) AS support
FROM held GROUP BY product_ids"""
