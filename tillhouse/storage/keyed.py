"""Hash-partitioned tables for key lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tillhouse.operators.joins import semi_join
from tillhouse.storage.table import StoredTable, collect_partition_values, in_partitions

NUM_KEY_BUCKETS = 16


class HashPartitionedTable(StoredTable):
    """A table that is partitioned by the hash of its ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, partition_by="key_bucket")
        self.key = key

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on the key column, scanning only the matching partitions."""
        buckets = collect_partition_values(self._to_layout(keys_df), self.partition_by)
        pruned_df = self._scan(self._commit()).where(
            in_partitions(self.partition_by, buckets)
        )
        return semi_join(self._from_layout(pruned_df), self.key, keys_df)

    def _to_layout(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.partition_by, pmod(xxhash64(self.key), NUM_KEY_BUCKETS).cast("int")
        )

    def _from_layout(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop(self.partition_by)
