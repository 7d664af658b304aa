"""Gap-free row numbers without a single-task window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tillhouse.functions import ColumnOrName
from tillhouse.storage.scratch import Stage, materialize

# monotonically_increasing_id() is the partition number followed by this many bits of position.
POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
    store: Stage = materialize,
) -> NumberedRows:
    """Number the rows from ``start`` in a total order, as the bigint column ``name``.

    The rows are range-sorted over many partitions, and each one's number is its position in its
    partition plus the sizes of the partitions before it. Range bounds are sampled anew on every
    run of a plan, so the sorted rows are written down by ``store`` before they are counted.
    Only one size per partition is collected.
    """
    placed = store(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition = shiftright(name, POSITION_BITS).cast("int")
    sizes = dict(placed.groupBy(partition).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    firsts = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(ordered_sizes, initial=start))})"
    )
    number = firsts[partition] + col(name) % 2**POSITION_BITS
    return NumberedRows(placed.withColumn(name, number), sum(sizes.values()))
