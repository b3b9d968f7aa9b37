"""As-of join: each row of a fact stream takes the newest version of its key at or
before its own time.

Spark has no as-of join, so both sides are unioned into one stream per key,
ordered by (time, side), with versions before facts at equal times so the bound
is inclusive.  The newest version so far is a blocked ``prefix_last`` scan:
each key's time line is cut into blocks of bounded size, so a key that holds
a third of the versions still spreads over many tasks.  A version whose payload
is null still hides older ones, because the whole version travels as one struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import scan


def asof_join(facts: DataFrame, versions: DataFrame, keys: Sequence[str], fact_time: str,
              version_time: str, version_cols: Sequence[str], out: str = "version",
              block_rows: int = scan.DEFAULT_BLOCK_ROWS, stats: DataFrame | None = None,
              version_order: str | None = None) -> DataFrame:
    """Add ``out`` to every fact row: a struct of the version's time (``time``) and
    ``version_cols`` for the newest version of the fact's key with
    ``version_time <= fact_time``; null when there is none.

    Among versions of one key with equal times the one with the highest
    ``version_order`` wins (so raw messages need no de-duplication first; copies carry
    equal payloads); without ``version_order`` there must be one version per key and
    time.  Facts with a null key or time never match.  Fact rows travel through the scan whole, so no
    join back is needed.  ``stats`` (from ``scan.time_stats``) sizes the blocks; by default
    it is computed from ``versions``, but any table with the same key and time spread
    (such as the raw feed behind the versions) works and can be cheaper.
    """
    keys = list(keys)
    payload = F.struct(F.col(version_time).alias("time"),
                       *[F.col(c).alias(c) for c in version_cols])
    fact_row = F.struct(*[F.col(c) for c in facts.columns])
    matchable = F.col(fact_time).isNotNull()
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    v_ok = F.col(version_time).isNotNull()
    for k in keys:
        v_ok = v_ok & F.col(k).isNotNull()
    order_type = versions.schema[version_order].dataType if version_order else None
    tie = F.col(version_order) if version_order else F.lit(None)
    v = versions.where(v_ok).select(
        *keys, F.col(version_time).alias("_t"), F.lit(0).alias("_side"), tie.alias("_tie"),
        payload.alias("_payload"), F.lit(None).cast(facts.select(fact_row).schema[0].dataType)
        .alias("_fact"))
    f = facts.where(matchable).select(
        *keys, F.col(fact_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(order_type or "int").alias("_tie"),
        F.lit(None).cast(v.schema["_payload"].dataType).alias("_payload"), fact_row.alias("_fact"))
    if stats is None:
        stats = scan.time_stats(v, keys, "_t", block_rows)
    both = scan.time_blocks(v.unionByName(f), keys, "_t", stats)
    walked = scan.prefix_last(both, keys, [F.col("_t"), F.col("_side"), F.col("_tie")],
                              F.col("_payload"), out)
    found = walked.where(F.col("_side") == 1).select("_fact.*", out)
    unmatched = facts.where(~matchable).withColumn(
        out, F.lit(None).cast(v.schema["_payload"].dataType))
    return found.unionByName(unmatched)
