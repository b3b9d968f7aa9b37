"""Surrogate ids that continue a store's sequence in arrival order, without a global window.

Rows are cut into blocks of ``block_rows`` consecutive order values.  Block sizes
go into a small table whose running sum gives each block's first id; inside a
block a ``row_number`` adds the rank.  Every task holds one block at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import scan


def consecutive_ids(df: DataFrame, order_col: str, start: int, out: str = "id",
                    block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``out`` = ``start`` + rank of ``order_col`` (1-based).  ``order_col`` must be unique."""
    blocked = scan.seq_blocks(df, order_col, block_rows)
    sizes = blocked.groupBy(scan.BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(scan.BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(scan.BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy(scan.BLOCK).orderBy(order_col))
    return blocked.join(offsets, scan.BLOCK, "left").withColumn(
        out, (F.lit(start) + F.col("_off") + rank).cast("long")).drop(scan.BLOCK, "_off")


def max_id(df: DataFrame, column: str = "id") -> int:
    """Highest id of a table (0 when empty): one scalar reaches the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def lower_quantile(df: DataFrame, column: str, part: int, parts: int) -> int | None:
    """The smallest value of a unique ``column`` that at least ``part / parts`` of the rows do not
    exceed.  Ranks come from blocks, so no task sees all values."""
    rank = max(1, -(-df.count() * part // parts))
    row = consecutive_ids(df.select(column), column, 0, "_rank").where(F.col("_rank") == rank).first()
    return row[column] if row else None
