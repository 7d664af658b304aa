"""Customer reports: RFM scores, cohort retention and duplicate accounts."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    first,
    lit,
    months_between,
    posexplode,
    regexp_replace,
    trim,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, sum_or_zero, to_cents
from tillhouse.functions.text import ascii_lower
from tillhouse.models.sales import get_latest_orders
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.numbering import number_rows
from tillhouse.storage.scratch import materialize

MAX_SCORE = 5


def attributable_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record of each order, excluding those without a user or a date."""
    headers = get_latest_orders(orders, "user_id", "order_date", *columns)
    return headers.where("user_id IS NOT NULL AND sale_date IS NOT NULL")


def buyer_totals(headers: DataFrame) -> DataFrame:
    """Compute each user's ``orders``, ``cents`` and ``recency_days`` as of the latest sale date in ``headers``."""
    buyers = headers.groupBy("user_id").agg(
        count("*").alias("orders"),
        sum_or_zero(to_cents("total_amount_usd")).alias("cents"),
        F.max("sale_date").alias("last_day"),
    )
    buyers = materialize(buyers)
    max_sale_date = buyers.select(F.max("last_day")).scalar()
    return buyers.withColumn("recency_days", datediff(max_sale_date, "last_day")).drop(
        "last_day"
    )


def _score_thresholds(buyers: DataFrame, measures: Sequence[Column]) -> list[list[int]]:
    """Return the inclusive upper bounds of the four lowest quintiles of each measure.

    All measures share one distributed sort, and only the boundary values are collected.
    """
    unpivoted = buyers.select(
        "user_id", posexplode(array(*measures)).alias("measure", "value")
    )
    ranked, row_count = number_rows(unpivoted, ["measure", "value", "user_id"], "row")
    buyer_count = row_count // len(measures)
    cutoff_ranks = [
        ceil(Fraction(buyer_count * quintile, MAX_SCORE))
        for quintile in range(1, MAX_SCORE)
    ]
    rank = (col("row") - col("measure").cast("bigint") * buyer_count).alias("rank")
    cutoff_rows = (
        ranked.select("measure", rank, "value")
        .where(col("rank").isin(cutoff_ranks))
        .collect()
    )
    thresholds = {(row.measure, row.rank): row.value for row in cutoff_rows}
    return [
        [thresholds[measure, cutoff] for cutoff in cutoff_ranks if cutoff]
        for measure in range(len(measures))
    ]


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, using completed orders.

    A score is 1 plus the number of full quintiles of buyers who rank strictly lower. This equals the
    number of thresholds a value exceeds, which avoids ranking all buyers in a single-partition window.
    """
    headers = attributable_orders(orders, "order_status", "total_amount_usd")
    buyers = buyer_totals(headers.where("order_status = 'completed'"))
    measures = {
        "recency_score": -col("recency_days").cast("bigint"),
        "frequency_score": col("orders"),
        "spend_score": col("cents"),
    }
    scores = (
        sum(
            ((measure > threshold).cast("int") for threshold in thresholds), lit(1)
        ).alias(name)
        for (name, measure), thresholds in zip(
            measures.items(), _score_thresholds(buyers, list(measures.values()))
        )
    )
    return buyers.select(
        "user_id",
        "recency_days",
        col("orders").alias("frequency"),
        from_cents("cents").alias("spend_usd"),
        *scores
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue for each first-purchase cohort."""
    headers = attributable_orders(orders, "total_amount_usd")
    user_months = headers.groupBy(
        "user_id", month_start("sale_date").alias("month")
    ).agg(sum_or_zero(to_cents("total_amount_usd")).alias("cents"))
    user_months = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohort_age = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    totals = user_months.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_users"), F.sum("cents").alias("cents")
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
        from_cents("cents").alias("revenue_usd"),
    )


def identity_clusters(user_extracts: DataFrame) -> DataFrame:
    """Cluster accounts that ever shared an email or phone number, directly or transitively.

    Accounts are linked only to the minimum user id with the same contact, so a placeholder value
    shared by a third of all accounts creates one edge per account rather than one per pair.
    """
    email = ascii_lower(trim("email"))
    phone = regexp_replace("phone", "[^0-9]", "")
    contacts = user_extracts.select(
        "user_id", posexplode(array(email, phone)).alias("kind", "contact")
    )
    user_contacts = contacts.where("contact <> ''").distinct()
    contact_stats = user_contacts.groupBy("kind", "contact").agg(
        F.min("user_id").alias("b"), count("*").alias("holders")
    )
    edges = skew_join(
        user_contacts, contact_stats.where("holders > 1"), ["kind", "contact"]
    ).selectExpr("user_id AS a", "b")

    members = connected_components(edges).withColumnRenamed("vertex", "user_id")
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("least"), count("*").alias("size")
    )
    users = user_extracts.select("user_id").distinct()
    return users.join(
        skew_join(members, clusters, "component"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("least", "user_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
