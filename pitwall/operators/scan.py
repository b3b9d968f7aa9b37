"""Ordered scans per key that stay parallel when one key is hot.

A running aggregate "over all earlier rows of my key" is a window partitioned
by the key.  When one key holds a large share of the rows, that window puts
the share into one task.  These scans split every key's order into blocks
of bounded size and run the window per (key, block).  Each block's total goes
into a small summary table (one row per key and block), where a second window
gives the carry-in from the earlier blocks.  The carry joins back on
(key, block), so no task ever holds more than one block.

Blocks follow a sequence number (``seq_blocks``: arrival order is unique per
message, so a block holds at most ``block_rows`` messages) or an event time
(``time_blocks``: each key's time is cut into slots of fixed length, and slots with more than
``block_rows`` rows are cut again at running row counts, so the number of blocks grows with the key
and no block holds more than ``block_rows`` rows besides those of its last instant).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"

# Default rows per block: big enough that the summary table stays small,
# small enough that one block always fits one task.
DEFAULT_BLOCK_ROWS = 1 << 20

# Length of a time slot, about 2.3 hours, and the highest number of blocks in one.
SLOT_MS = 1 << 23
SLOT_BLOCKS = 1 << 20


def seq_blocks(df: DataFrame, seq_col: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Block id from a unique arrival number: at most ``block_rows`` rows per block."""
    return df.withColumn(BLOCK, F.floor(F.col(seq_col) / F.lit(block_rows)).cast("long"))


def _slot(time: Column) -> Column:
    return F.floor(F.unix_millis(time) / SLOT_MS)


def _full_blocks(counts: DataFrame, keys: Sequence[str], order: str, start: Column, block_rows: int) -> DataFrame:
    """The rows of ``counts`` (``_n`` rows each, after ``start`` earlier ones) in which a block fills up.
    ``_before`` is the number of rows before each."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counted = counts.withColumn("_before", start + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return counted.where(F.floor(F.col("_before") / block_rows) < F.floor((F.col("_before") + F.col("_n")) / block_rows))


def time_stats(df: DataFrame, keys: Sequence[str], time_col: str,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The times that cut each slot of a key with more than ``block_rows`` rows into blocks; slots
    with fewer rows, nearly all, have no row.

    Rows are counted by second first, and by instant only in the seconds in which a block fills up, so
    that no task sorts all instants of a slot.  The lists of such slots and seconds hold at most one row
    for ``block_rows`` rows of ``df`` and are broadcast, so that the rows of a busy slot stay where they are read."""
    slot = [*keys, "_slot"]
    timed = df.where(F.col(time_col).isNotNull()).select(
        *keys, _slot(F.col(time_col)).alias("_slot"), F.unix_millis(F.col(time_col)).alias("_t"))
    dense = timed.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
    rows = timed.join(F.broadcast(dense.select(*slot)), slot, "left_semi").withColumn("_second", F.floor(F.col("_t") / 1000))
    seconds = _full_blocks(rows.groupBy(*slot, "_second").agg(F.count(F.lit(1)).alias("_n")), slot, "_second",
                           F.lit(0), block_rows).select(*slot, "_second", F.col("_before").alias("_start"))
    instants = rows.join(F.broadcast(seconds), [*slot, "_second"]).groupBy(*slot, "_second", "_start", "_t").agg(F.count(F.lit(1)).alias("_n"))
    cuts = _full_blocks(instants, [*slot, "_second"], "_t", F.col("_start"), block_rows)
    return cuts.groupBy(*slot).agg(F.collect_list(F.col("_t") + 1).alias("_cuts"))


def time_blocks(df: DataFrame, keys: Sequence[str], time_col: str, stats: DataFrame,
                descending: bool = False) -> DataFrame:
    """Block id of each row, rising with its time; rows without a time come first.  With ``descending``
    the ids rise as time falls, for scans that walk time backwards.

    Rows are dealt by key and block, so that a window over both never finds a whole hot key in
    one task, whichever way the cuts were joined."""
    t = F.unix_millis(F.col(time_col))
    earlier_cuts = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut <= t))).otherwise(0)
    block = F.col("_slot") * SLOT_BLOCKS + earlier_cuts
    return df.withColumn("_slot", _slot(F.col(time_col))).join(F.broadcast(stats), [*keys, "_slot"], "left").withColumn(
        BLOCK, F.coalesce(-block if descending else block, F.lit(-(1 << 62))).cast("long")) \
        .select(*df.columns, BLOCK).repartition(*keys, BLOCK)


def _window(keys: Sequence[str], *more: str):
    cols = [*keys, *more]
    return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))


def _order_struct(order: Sequence[Column]) -> Column:
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])


def prefix_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                out: str, inclusive: bool = True) -> DataFrame:
    """``out`` = the last non-null ``value`` among earlier rows of the key (and the row itself
    when ``inclusive``), in ``order``.  ``df`` must carry a block column from
    ``seq_blocks``/``time_blocks`` that rises with ``order`` inside each key.  ``order``
    holds ascending value expressions (negate a value to walk it backwards).
    """
    end = 0 if inclusive else -1
    w_block = _window(keys, BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    inner = df.withColumn("_val", value).withColumn(
        "_in", F.last("_val", ignorenulls=True).over(w_block))
    ordering = _order_struct(order)
    summary = inner.groupBy(*keys, BLOCK).agg(
        F.max_by(F.col("_val"), F.when(F.col("_val").isNotNull(), ordering)).alias("_blk"))
    w_keys = _window(keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK,
                           F.last("_blk", ignorenulls=True).over(w_keys).alias("_carry"))
    return inner.join(carry, [*keys, BLOCK], "left").withColumn(
        out, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_val", "_in", "_carry")


def prefix_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
               out: str, inclusive: bool = False) -> DataFrame:
    """``out`` = the largest ``value`` among earlier rows of the key (and the row itself when
    ``inclusive``), in ``order``; null when there is none.  Needs a block column."""
    end = 0 if inclusive else -1
    w_block = _window(keys, BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    inner = df.withColumn("_val", value).withColumn("_in", F.max("_val").over(w_block))
    summary = inner.groupBy(*keys, BLOCK).agg(F.max("_val").alias("_blk"))
    w_keys = _window(keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK, F.max("_blk").over(w_keys).alias("_carry"))
    return inner.join(carry, [*keys, BLOCK], "left").withColumn(
        out, F.greatest(F.col("_in"), F.col("_carry"))).drop("_val", "_in", "_carry")


def prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
               out: str, inclusive: bool = True) -> DataFrame:
    """``out`` = running sum of ``value`` per key in ``order``.  Needs a block column."""
    end = 0 if inclusive else -1
    w_block = _window(keys, BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    inner = df.withColumn("_val", value).withColumn(
        "_in", F.coalesce(F.sum("_val").over(w_block), F.lit(0)))
    summary = inner.groupBy(*keys, BLOCK).agg(F.coalesce(F.sum("_val"), F.lit(0)).alias("_blk"))
    w_keys = _window(keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BLOCK,
                           F.coalesce(F.sum("_blk").over(w_keys), F.lit(0)).alias("_carry"))
    return inner.join(carry, [*keys, BLOCK], "left").withColumn(
        out, F.col("_in") + F.coalesce(F.col("_carry"), F.lit(0))).drop("_val", "_in", "_carry")
