"""Exact frequent pair and itemset mining for baskets of any size.

Pair generation is quadratic in basket size, and one wholesale order can contain much of the catalog.
Three optimizations limit the cost without affecting the result:

* Items below the minimum support are pruned first, since they cannot be in a frequent pair.
* Each item is excluded from a few of its largest baskets (prefix filtering). A frequent pair occurs
  in several baskets, so it is still found. Excluded baskets are only probed for pairs found elsewhere.
* The remaining items of a large basket are split into blocks, and block pairs are distributed across tasks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    explode_outer,
    expr,
    pmod,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, staged

BLOCK_SIZE = 128

# Caps the size of each item's excluded-basket array. Its remaining large baskets are paired in blocks.
MAX_BASKETS_SAT_OUT = 16


@dataclass(frozen=True)
class Baskets:
    """Basket contents. ``members`` has one row per ``basket`` and ``item``, with the basket's ``size``."""

    members: DataFrame
    count: int
    block_size: int = BLOCK_SIZE

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_column: str,
        item_column: str,
        block_size: int = BLOCK_SIZE,
    ) -> "Baskets":
        """Build baskets from the distinct (basket, item) rows, dropping those where either is null."""
        members = (
            df.selectExpr(f"{basket_column} AS basket", f"{item_column} AS item")
            .dropna()
            .distinct()
        )
        sizes = members.groupBy("basket").agg(
            F.count("*").alias("size"), F.min("item").alias("least")
        )
        members_with_size = materialize(skew_join(members, sizes, "basket"))
        return cls(
            members_with_size.drop("least"),
            members_with_size.where("item = least").count(),
            block_size,
        )

    @property
    def large_members(self) -> DataFrame:
        """The members of baskets with more than ``block_size`` items."""
        return self.members.where(col("size") > self.block_size)

    def frequent(self, min_count: int) -> "FrequentItems":
        """Return the items that occur in at least ``min_count`` baskets, prepared for itemset counting."""
        counts = self.members.groupBy("item").count().where(col("count") >= min_count)
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = self.large_members.withColumn("rank", row_number().over(size_window))
        excluded_members = ranked.where(
            col("rank") <= min(min_count - 1, MAX_BASKETS_SAT_OUT)
        )
        excluded_baskets = excluded_members.groupBy("item").agg(
            collect_list("basket").alias("sat_out")
        )
        items = counts.join(excluded_baskets, "item", "left").withColumn(
            "sat_out", coalesce("sat_out", array())
        )
        return FrequentItems(self, materialize(items), min_count)


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr(
        "basket", "items", "posexplode(items) AS (position, a)"
    )
    return exploded.selectExpr(
        "basket", "a", "explode(slice(items, position + 2, size(items))) AS b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate the item pairs that span two blocks of the same basket."""
    large_basket_blocks = blocks.where("block_count > 1")
    replicated = large_basket_blocks.where("block < block_count - 1").selectExpr(
        "basket",
        "items AS others",
        "explode(sequence(block + 1, block_count - 1)) AS block",
    )
    # Block pairs are small when shuffled but large once exploded, so use an explicit
    # partition count that adaptive query execution (AQE) will not coalesce.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs = replicated.join(large_basket_blocks, ["basket", "block"]).repartition(
        num_partitions, "basket", "block", "others"
    )
    pairs = block_pairs.withColumn("x", explode("others")).withColumn(
        "y", explode("items")
    )
    return pairs.selectExpr("basket", "least(x, y) AS a", "greatest(x, y) AS b")


@dataclass(frozen=True)
class FrequentItems:
    """Frequent items. ``items`` holds each ``item``, its ``count`` and its excluded baskets (``sat_out``)."""

    baskets: Baskets
    items: DataFrame
    min_count: int

    def pairs(self) -> DataFrame:
        """Return each frequent pair ``a`` < ``b`` with its ``count``, ``count_a`` and ``count_b``."""
        return self._count_pairs(self._listed_pairs()).drop("probed")

    def sets(self) -> DataFrame:
        """Return each frequent itemset as an ascending ``items`` array, with its ``count``.

        Each pass extends itemsets by one item, using only frequent pairs within the baskets
        that contain them. Iteration stops when a pass yields no frequent itemsets.
        """
        with staged(self._listed_pairs()) as generated_pairs:
            pairs = materialize(self._count_pairs(generated_pairs))
            filtered_pairs = skew_join(
                generated_pairs, pairs.select("a", "b"), ["a", "b"], "left_semi"
            )
            basket_pairs = materialize(
                filtered_pairs.unionByName(
                    pairs.selectExpr("explode(probed) AS basket", "a", "b")
                )
            )

        levels = [
            self.items.selectExpr("array(item) AS items", "count"),
            pairs.selectExpr("array(a, b) AS items", "count"),
        ]
        basket_itemsets = basket_pairs.selectExpr("basket", "array(a, b) AS items")
        while not levels[-1].isEmpty():
            extended = skew_join(
                basket_itemsets.withColumn("a", element_at("items", -1)),
                basket_pairs,
                ["basket", "a"],
            )
            candidates = materialize(
                extended.selectExpr("basket", "array_append(items, b) AS items")
            )
            frequent_itemsets = materialize(
                candidates.groupBy("items")
                .count()
                .where(col("count") >= self.min_count)
            )
            basket_itemsets = skew_join(
                candidates, frequent_itemsets.select("items"), "items", "left_semi"
            )
            levels.append(frequent_itemsets)
        return reduce(DataFrame.unionByName, levels)

    def _blocks(self) -> DataFrame:
        """Hash each basket's frequent, non-excluded items into sorted arrays of roughly ``block_size`` items."""
        members = skew_join(self.baskets.members.where("size > 1"), self.items, "item")
        included = members.where("NOT array_contains(sat_out, basket)")
        with_block_count = included.withColumn(
            "block_count", ceil(col("size") / self.baskets.block_size)
        )
        block = pmod(xxhash64("item"), "block_count").alias("block")
        return with_block_count.groupBy("basket", "block_count", block).agg(
            sort_array(collect_list("item")).alias("items")
        )

    def _listed_pairs(self) -> DataFrame:
        """Generate (``basket``, ``a``, ``b``) rows for frequent items where neither is excluded from the basket."""
        blocks = self._blocks()
        return _pairs_within_blocks(blocks).unionByName(_pairs_across_blocks(blocks))

    def _candidates(self, generated_pairs: DataFrame) -> DataFrame:
        """Return the pairs that would be frequent if every basket excluded for either item contained both."""
        pairs = generated_pairs.groupBy("a", "b").count()
        for side in "ab":
            item_stats = self.items.selectExpr(
                f"item AS {side}", f"count AS count_{side}", f"sat_out AS out_{side}"
            )
            pairs = skew_join(pairs, item_stats, side)
        pairs = pairs.withColumn("unchecked", array_union("out_a", "out_b"))
        return pairs.where(f"count + size(unchecked) >= {self.min_count}")

    def _count_pairs(self, generated_pairs: DataFrame) -> DataFrame:
        """Return frequent pairs with counts that include the excluded baskets containing both items (``probed``)."""
        probes = self._candidates(generated_pairs).withColumn(
            "basket", explode_outer("unchecked")
        )
        # A basket excluded for one item is known to contain it, so only the other item needs a lookup.
        probes = probes.withColumn(
            "item", expr("if(array_contains(out_a, basket), b, a)")
        )
        probe_results = skew_join(
            probes, self.baskets.large_members, ["basket", "item"], "left"
        )
        pair_counts = probe_results.groupBy(
            "a", "b", "count", "count_a", "count_b"
        ).agg(
            collect_list(when(col("size").isNotNull(), col("basket"))).alias("probed")
        )
        total_counts = pair_counts.withColumn("count", col("count") + size("probed"))
        return total_counts.where(col("count") >= self.min_count)
