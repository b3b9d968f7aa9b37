"""Compare stored laps with what the feeds say they should be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.schemas import LAP_KEY

VALUES = [c for c in schemas.DRIVER_LAP_COLUMNS if c not in LAP_KEY]


def lap_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Lap keys that are missing from the store, unknown to the feeds, or stored with other values.

    ``expected`` has one row per lap key.  If the store repeats a key, its highest id counts."""
    row = F.struct("id", *VALUES)
    kept = stored.where(F.col("driver_number").isNotNull() & F.col("lap_number").isNotNull()) \
        .groupBy(*LAP_KEY).agg(F.max_by(row, "id").alias("stored"))
    both = expected.select(*LAP_KEY, F.struct(*VALUES).alias("expected")).join(kept, LAP_KEY, "full_outer")
    differing = F.concat_ws(",", *[
        F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in VALUES])
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unknown") \
        .when(differing != "", "outdated")
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *LAP_KEY, "status", F.when(F.col("status") == "outdated", differing).alias("differing"),
        F.col("stored.id").alias("stored_id"))
