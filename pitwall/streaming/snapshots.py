"""Snapshot ingestion as a stream of landed fetches.

The poller's state -- the current session, the epoch number and each feed's size
mark -- lives in a table of a few rows (``state/batch=<id>``; the newest batch folder
is current).  The last record of each lap lives in ``laps``, to which a batch adds only
the laps that it changed.  Each micro-batch is processed by the batch operators with
that state prepended as seed rows: a race-control cycle carrying the current session,
one fetch per feed carrying its mark, and the last record of each lap that the batch
mentions.  Seed rows are dropped from the output, and the state after the batch is saved
before its messages are published, so a replayed batch id recomputes the same messages
from the same saved state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.jsonfmt import JSON_OPTIONS
from pitwall.operators import scan
from pitwall.operators import snapshots as snap
from pitwall.sinks.store import _exists, in_order

B = scan.DEFAULT_BLOCK_ROWS
POLLS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("cycle", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())])
# kind: 'session' (key, is_set), 'epoch' (epoch), 'mark' (feed, size)
STATE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("session_key", T.LongType()),
    T.StructField("is_set", T.BooleanType()), T.StructField("epoch", T.IntegerType()),
    T.StructField("feed", T.StringType()), T.StructField("size", T.IntegerType())])
LAPS = "lap_key string, record string, batch long, epoch int"
SEED_ID = -1


def _latest_state(spark: SparkSession, state_dir: str, before_batch: int) -> DataFrame:
    if not _exists(spark, state_dir):
        return spark.createDataFrame([], STATE)
    with_batch = T.StructType(STATE.fields + [T.StructField("batch", T.LongType())])
    states = spark.read.schema(with_batch).parquet(state_dir) \
        .where(F.col("batch") < before_batch)
    last = states.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], STATE)
    return states.where(F.col("batch") == last).drop("batch")


def last_laps(spark: SparkSession, path: str, epoch: int, before_batch: int) -> DataFrame:
    """``lap_key`` and ``record`` of each lap of the epoch as the batches before left it."""
    if not _exists(spark, path):
        return spark.createDataFrame([], "lap_key string, record string")
    return spark.read.schema(LAPS).parquet(path).where((F.col("epoch") == epoch) & (F.col("batch") < before_batch)) \
        .groupBy("lap_key").agg(F.max_by("record", "batch").alias("record"))


def _lap_key(rec: F.Column) -> F.Column:
    return F.to_json(F.struct(rec["driver_number"].alias("d"), rec["lap_number"].alias("l")),
                     JSON_OPTIONS)


def process_batch(spark: SparkSession, polls: DataFrame, state: DataFrame, laps_before: Callable[[int], DataFrame],
                  block_rows: int = B, held: list | None = None
                  ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(messages, changed lap rows, new state, new lap records) for one batch of fetches after ``state``;
    ``laps_before`` gives the last lap records of an epoch.
    Intermediate tables read more than once are persisted and appended to ``held`` for
    the caller to release once the outputs are written."""
    held = held if held is not None else []

    def keep(df: DataFrame) -> DataFrame:
        df = df.persist()
        held.append(df)
        return df

    state = keep(state)
    srow = state.where(F.col("kind") == "session").first()
    erow = state.where(F.col("kind") == "epoch").first()
    prev_epoch = erow["epoch"] if erow is not None else 0
    session_set = srow is not None and srow["is_set"]

    fetches = keep(snap.fetch_table(snap.with_array(polls)))
    if session_set:
        seed_cycle = spark.createDataFrame(
            [(SEED_ID, SEED_ID, "race_control", 1, srow["session_key"])],
            "fetch_id long, cycle long, feed string, size int, first_key long")
        keyed = fetches.unionByName(seed_cycle)
    else:
        keyed = fetches
    events = snap.session_events(keyed, block_rows)
    shift = (prev_epoch - 1) if session_set else prev_epoch
    events = keep(events.withColumn("epoch", (F.col("epoch") + F.lit(shift)).cast("int")))
    epoched = snap.fetch_epochs(fetches, events, block_rows)
    # Fetches before the batch's first event stay in the previous epoch.
    first_event = events.where("event").where(F.col("cycle") != SEED_ID).agg(F.min("cycle")).first()[0]
    if first_event is None:
        epoched = epoched.withColumn("epoch", F.lit(prev_epoch).cast("int"))
    else:
        epoched = epoched.withColumn("epoch", F.when(F.col("cycle") < first_event, F.lit(prev_epoch))
                                     .otherwise(F.col("epoch")).cast("int"))
    marks = state.where(F.col("kind") == "mark").select(
        F.lit(SEED_ID).cast("long").alias("fetch_id"), F.lit(SEED_ID).cast("long").alias("cycle"),
        "feed", "size", F.lit(None).cast("long").alias("first_key"),
        F.lit(prev_epoch).cast("int").alias("epoch"))
    marked = keep(snap.with_marks(epoched.unionByName(marks), block_rows).where(
        F.col("fetch_id") != SEED_ID))

    control = events.where("event").where(F.col("cycle") != SEED_ID).select(
        "fetch_id", F.lit(-1).alias("ordinal"), F.lit(schemas.CONTROL_TOPIC).alias("topic"),
        F.to_json(F.struct(F.lit("new_session").alias("action"), "session_key"),
                  JSON_OPTIONS).alias("value"))
    new = snap.new_elements(polls, marked)
    parts = [control]
    for feed in ("race_control", "position", "drivers"):
        rec = snap.record(F.col("el"), feed)
        parts.append(new.where(F.col("feed") == feed).select(
            "fetch_id", "ordinal", F.lit(schemas.FEED_TOPICS[feed]).alias("topic"),
            snap.record_json(rec).alias("value")))
    laps = keep(new.where(F.col("feed") == snap.LAPS).select(
        "fetch_id", "ordinal", "epoch", snap.record(F.col("el"), snap.LAPS).alias("rec")))
    mentioned = laps.select(_lap_key(F.col("rec")).alias("lap_key")).distinct()
    seeds = laps_before(prev_epoch).join(mentioned, "lap_key", "left_semi").select(
        F.lit(SEED_ID).cast("long").alias("fetch_id"), F.lit(0).alias("ordinal"),
        F.lit(prev_epoch).cast("int").alias("epoch"),
        snap.record(F.try_parse_json("record"), snap.LAPS, normalise=False).alias("rec"))
    passed = keep(snap.changed_records(laps.unionByName(seeds), block_rows).where(
        F.col("fetch_id") != SEED_ID))
    complete = snap.complete_record(F.col("rec"), snap.LAPS)
    parts.append(passed.where(complete).select(
        "fetch_id", "ordinal", F.lit(schemas.FEED_TOPICS["laps"]).alias("topic"),
        snap.record_json(F.col("rec")).alias("value")))
    messages = parts[0]
    for p in parts[1:]:
        messages = messages.unionByName(p)
    messages = messages.withColumn("ordinal", F.col("ordinal").cast("int"))
    changed = passed.select("fetch_id", "ordinal", *snap.typed_lap(F.col("rec")),
                            complete.alias("complete"))

    # State after the batch.
    last_key = events.where(F.col("cycle") != SEED_ID).orderBy(F.col("cycle").desc()).first()
    if last_key is not None:
        session_key, is_set = last_key["session_key"], last_key["session_key"] is not None
    else:
        session_key = srow["session_key"] if srow is not None else None
        is_set = session_set
    final_epoch = marked.agg(F.max("epoch")).first()[0]
    ev_max = events.agg(F.max("epoch")).first()[0]
    final_epoch = max([e for e in (final_epoch, ev_max, prev_epoch) if e is not None])
    head = spark.createDataFrame(
        [("session", session_key, is_set, None, None, None), ("epoch", None, None, final_epoch, None, None)], STATE)
    if final_epoch == prev_epoch:
        old_marks = state.where(F.col("kind") == "mark").select("feed", "size")
    else:
        old_marks = spark.createDataFrame([], "feed string, size int")
    mark_rows = marked.where(F.col("epoch") == final_epoch).select("feed", "size") \
        .unionByName(old_marks).groupBy("feed").agg(F.max("size").alias("size")).select(
        F.lit("mark").alias("kind"), F.lit(None).cast("long").alias("session_key"),
        F.lit(None).cast("boolean").alias("is_set"), F.lit(None).cast("int").alias("epoch"),
        "feed", F.col("size").cast("int"))
    lap_rows = passed.groupBy("epoch", _lap_key(F.col("rec")).alias("lap_key")).agg(
        F.max_by(snap.record_json(F.col("rec")), F.struct("fetch_id", "ordinal")).alias("record"))
    return messages, changed, head.unionByName(mark_rows), lap_rows


def ingest_batch(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int,
                 block_rows: int = B) -> None:
    """One micro-batch: messages and changed laps from the saved state, state saved first,
    then messages published (overwriting this batch id's folder, so replays are exact)."""
    state = _latest_state(spark, f"{out_dir}/state", batch_id)
    held: list = []
    try:
        messages, changed, new_state, lap_rows = process_batch(
            spark, batch, state, lambda epoch: last_laps(spark, f"{out_dir}/laps", epoch, batch_id), block_rows, held)
        in_order(lap_rows, "epoch").write.mode("overwrite").parquet(f"{out_dir}/laps/batch={batch_id}")
        new_state.write.mode("overwrite").parquet(f"{out_dir}/state/batch={batch_id}")
        changed.write.mode("overwrite").parquet(f"{out_dir}/changed_laps/batch={batch_id}")
        messages.write.mode("overwrite").parquet(f"{out_dir}/messages/batch={batch_id}")
    finally:
        for df in held:
            df.unpersist()


def run_snapshot_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        block_rows: int = B) -> tuple[DataFrame, DataFrame]:
    """Ingest landed fetches until the input is drained; returns (messages, changed laps)."""
    reader = spark.readStream.schema(POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landing_dir.rstrip('/')}/feed_polls")
    q = stream.writeStream.queryName("snapshot_ingest").foreachBatch(
        lambda df, bid: ingest_batch(spark, out_dir, df, bid, block_rows)) \
        .option("checkpointLocation", f"{out_dir}/checkpoints/snapshot_ingest") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return (spark.read.parquet(f"{out_dir}/messages").drop("batch"),
            spark.read.parquet(f"{out_dir}/changed_laps").drop("batch"))
