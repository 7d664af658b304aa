"""Product recommendations based on popularity and each buyer's category affinity.

A product's score is P(category | buyer) * P(product | category), which reduces to its buyer count
times a boost that depends only on the buyer and the category. Products are ranked by popularity
within ranking groups (the ``shelf`` column): one per category, plus one overall. A buyer's best
products are at the top of the overall ranking or of a category they have purchased from. Taking the
top k of each, plus one per product already purchased there, gives the exact top k without a cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.numbering import number_rows
from tillhouse.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Prior weight, in purchases, for smoothing a buyer's category distribution towards the global one.
PRIOR_PURCHASES = 10

# Candidates are generated in blocks of this many slots to spread heavy buyers across tasks.
SLOTS_PER_BLOCK = 64


def _expand_to_ranking_groups(purchases: DataFrame) -> DataFrame:
    """Emit two rows per purchase: one for its category's ranking group (``shelf``) and one for the overall group."""
    groups_expr = "array(named_struct('overall', false, 'name', category), named_struct('overall', true, 'name', ''))"
    return purchases.selectExpr(
        "user_id", "product_id", f"explode({groups_expr}) AS shelf"
    )


def _assign_rank_slots(group_purchases: DataFrame) -> DataFrame:
    """Count each product's ``buyers`` and assign a ``slot`` by popularity. Slots are consecutive within a group."""
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    return number_rows(popularity, ["shelf", desc("buyers"), "product_id"], "slot").rows


def _get_candidate_slots(
    group_purchases: DataFrame, slots: DataFrame, top_k: int
) -> DataFrame:
    """Return each buyer's candidate slots, with the buyer's ``boost`` for the slot's ranking group."""
    group_stats = slots.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("buyers").alias("shelf_purchases"),
    )
    total_purchases = slots.where("shelf.overall").select(F.sum("buyers")).scalar()
    user_stats = skew_join(
        group_purchases.groupBy("user_id", "shelf").agg(count("*").alias("own")),
        group_stats,
        "shelf",
    )

    affinity = when(col("shelf.overall"), 0).otherwise(
        col("own") / col("shelf_purchases")
    )
    boost = affinity + PRIOR_PURCHASES / total_purchases
    max_slot = expr(f"least(last, first + own + {top_k - 1})")
    block_starts = explode(sequence("first", max_slot, lit(SLOTS_PER_BLOCK)))
    blocks = user_stats.select(
        "user_id",
        boost.alias("boost"),
        max_slot.alias("reach"),
        block_starts.alias("start"),
    )
    slots_in_block = (
        f"explode(sequence(start, least(reach, start + {SLOTS_PER_BLOCK - 1}))) AS slot"
    )
    return blocks.hint("rebalance", "user_id", "start").selectExpr(
        "user_id", "boost", slots_in_block
    )


def recommend(purchases: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the ``top_k`` highest-scoring products for each buyer, among those purchased only by others.

    ``purchases`` must have ``user_id``, ``product_id`` and a non-null ``category``.
    """
    distinct_purchases = materialize(
        purchases.select("user_id", "product_id", "category").distinct()
    )
    group_purchases = _expand_to_ranking_groups(distinct_purchases)
    slots = _assign_rank_slots(group_purchases)
    candidates = skew_join(
        _get_candidate_slots(group_purchases, slots, top_k), slots, "slot"
    )
    scored = candidates.groupBy("user_id", "product_id").agg(
        expr("max(boost * buyers) AS score")
    )
    unpurchased = scored.join(
        distinct_purchases, ["user_id", "product_id"], "left_anti"
    )

    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    ranked = unpurchased.select("user_id", position.alias("position"), "product_id")
    return ranked.where(col("position") <= top_k)
