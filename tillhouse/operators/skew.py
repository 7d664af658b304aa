"""Hot key detection and repartitioning for data skewed towards one key or file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.session import estimate_size_bytes

HOT_KEY_ROWS = 20_000

# The sample is sized to contain about this many rows of a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 20

# A key outside the top 10,000 has less than 1/10,000 of the rows, which a single task can handle.
MAX_HOT_KEYS = 10_000

# Spark's input size per scan task, and the amount of compressed text that justifies a parsing task.
BYTES_PER_SCAN_TASK = 128 * 2**20
BYTES_PER_PARSING_TASK = 64 * 2**10


def hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the non-null keys with approximately ``min_rows`` rows or more, most frequent first.

    Counts are estimated from a sample of the key column. Use the list only to choose between two
    exact strategies for a key, so that estimation errors affect performance but never correctness.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = counts.where(
        f"{key} IS NOT NULL AND count >= {round(min_rows * fraction)}"
    )
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]


def repartition_for_parallelism(
    df: DataFrame, bytes_per_task: int = BYTES_PER_PARSING_TASK
) -> DataFrame:
    """Repartition a scan before expensive per-row work, unless it is tiny or already has enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * BYTES_PER_SCAN_TASK
        else df
    )
