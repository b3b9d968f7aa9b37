"""Streaming jobs: latest position, race-control append, topic sink, lap enrichment,
lap pace windows and serving sync.

Each ``start_*`` function starts a query and returns it; ``run_*`` functions run to
the end of the available input (``trigger(availableNow=True)``) and return the
output table.  State that must outlive a batch lives in tables under ``out_dir``
(histories, stores, seen-message sets), written so that replaying a batch id gives
the same result.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall import schemas
from pitwall.functions.jsonfmt import to_message
from pitwall.operators import analytics as an
from pitwall.operators import control as ctl_ops
from pitwall.operators import laps as lap_ops
from pitwall.operators import positions as pos_ops
from pitwall.operators import scan
from pitwall.operators import serving as srv_ops
from pitwall.sinks.mirror import Mirror
from pitwall.sinks.serving import SERVING_TABLES
from pitwall.sinks.store import ControlStore, LapStore, _exists, by_session, discard, in_order, of_sessions
from pitwall.sources.topics import TopicSource, unreadable
from pitwall.streaming.history import PositionHistory

B = scan.DEFAULT_BLOCK_ROWS


def feed_stream(spark: SparkSession, source: str | TopicSource, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A typed feed as a stream: of the Parquet files landed in ``source/table``, or of the
    messages of its broker topic."""
    if isinstance(source, TopicSource):
        df = source.feed(spark, schemas.FEED_TOPICS[schemas.TABLE_FEEDS[table]], max_files_per_trigger)
    else:
        reader = spark.readStream.schema(schemas.FEED_SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(f"{source.rstrip('/')}/{table}")
    if table in schemas.EVENT_TIME:
        df = df.withWatermark(schemas.EVENT_TIME[table], schemas.WATERMARK_DELAY)
    return df


def stored_stream(spark: SparkSession, landing_dir: str, table: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}")


def _start(df: DataFrame, name: str, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def unseen(messages: DataFrame, earlier: DataFrame) -> DataFrame:
    """``messages`` whose arrival number is not in ``earlier``.

    Arrival numbers compress to almost nothing in a file, so Spark would take all earlier ones for a
    small table and send them through the driver; a merge join keeps them on the executors."""
    return messages.join(earlier.select("seq").hint("merge"), "seq", "left_anti")


# --- latest position -------------------------------------------------------------

LATEST = schemas.struct_of(schemas.POSITION_FIELDS)


def _latest_path(out_dir: str) -> str:
    return f"{out_dir}/latest_position"


def merge_latest(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Fold one batch into the latest-position table: per key the message with the greatest
    (date, seq) wins, so replays and late rows converge.  Changed keys are logged per batch."""
    path = _latest_path(out_dir)
    new = pos_ops.latest_position(batch)
    old = _read_batches(spark, path, LATEST).select(*LATEST.fieldNames())
    old_touched = of_sessions(old, new)
    both = old_touched.unionByName(new.select(*LATEST.fieldNames()))
    merged = pos_ops.latest_position(both).select(*LATEST.fieldNames())
    stage = f"{out_dir}/staging/latest-{batch_id}"
    merged.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(LATEST).parquet(stage)
    changed = staged.join(old_touched.hint("merge"), [*schemas.KEY, "seq"], "left_anti")
    # A replayed batch finds its own rows in the table already; its log of changes stands.
    updates = _batch_folder(f"{out_dir}/updates", batch_id)
    if not _exists(spark, f"{updates}/_SUCCESS"):
        changed.write.mode("overwrite").parquet(updates)
    by_session(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("session_key").parquet(path)


def start_latest_position(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    stream = feed_stream(spark, landing_dir, "position_feed", max_files_per_trigger)
    return _start(stream, "latest_position",
                  lambda df, bid: merge_latest(spark, out_dir, df, bid),
                  f"{out_dir}/checkpoints/latest_position", available_now)


def run_latest_position(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    start_latest_position(spark, landing_dir, out_dir, max_files_per_trigger).awaitTermination()
    return _read_batches(spark, _latest_path(out_dir), LATEST).select(
        *schemas.KEY, "seq", "date", "position")


# --- race-control append ------------------------------------------------------------

def append_control_batch(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int,
                         block_rows: int = B) -> None:
    msgs = batch.dropDuplicates(["seq"])
    ControlStore(spark, f"{out_dir}/race_control", block_rows=block_rows).append(
        ctl_ops.storable(msgs))
    ctl_ops.reject_reasons(msgs).write.mode("overwrite").parquet(
        _batch_folder(f"{out_dir}/race_control_rejects", batch_id))


def start_append_control(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    stream = feed_stream(spark, landing_dir, "control_feed", max_files_per_trigger)
    return _start(stream, "append_race_control",
                  lambda df, bid: append_control_batch(spark, out_dir, df, bid),
                  f"{out_dir}/checkpoints/race_control", available_now)


def run_append_control(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    start_append_control(spark, landing_dir, out_dir, max_files_per_trigger).awaitTermination()
    return ControlStore(spark, f"{out_dir}/race_control").read()


# --- topic sink ---------------------------------------------------------------------

def _messages_of(df: DataFrame, table: str) -> DataFrame:
    feed = schemas.TABLE_FEEDS[table]
    fields = [f.name for f in schemas.FEED_SCHEMAS[table].fields if f.name != "seq"]
    return df.select(F.lit(schemas.FEED_TOPICS[feed]).alias("topic"), "seq",
                     to_message(fields, df.schema).alias("value"))


def publish_batch(spark: SparkSession, out_dir: str, table: str, batch: DataFrame,
                  batch_id: int) -> None:
    """Write the batch's messages not written before (by topic and seq).  Each topic has its
    own folder, written by one query only."""
    topic = schemas.FEED_TOPICS[schemas.TABLE_FEEDS[table]]
    path = f"{out_dir}/topics/topic={topic}"
    msgs = _messages_of(batch.dropDuplicates(["seq"]), table).drop("topic")
    if _exists(spark, path):
        bounds = batch.agg(F.min("seq"), F.max("seq")).first()
        if bounds[0] is None:
            return
        msgs = unseen(msgs, spark.read.parquet(path).where(F.col("seq").between(bounds[0], bounds[1])))
    stage = f"{out_dir}/staging/{table}-{batch_id}"
    msgs.write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.mode("append").parquet(path)


def run_topic_sink(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the four typed feeds as JSON topic messages, each (topic, seq) once."""
    queries = []
    for table in schemas.TABLE_FEEDS:
        stream = feed_stream(spark, landing_dir, table, max_files_per_trigger)
        queries.append(_start(stream, f"topic_sink_{table}",
                              lambda df, bid, t=table: publish_batch(spark, out_dir, t, df, bid),
                              f"{out_dir}/checkpoints/topics_{table}", True))
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/topics").select("topic", "seq", "value")


# --- lap enrichment -----------------------------------------------------------------

WIDE_COLUMNS = ["seq", "session_key", "driver_number", "date", "position", "date_start",
                "lap_duration", "lap_number", "st_speed", "name_acronym", "team_name",
                "team_colour"]


def _tagged(df: DataFrame, table: str) -> DataFrame:
    cols = [F.lit(table).alias("feed")]
    for c in WIDE_COLUMNS:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast(schemas.FIELD_TYPES[c]).alias(c))
    return df.select(*cols)


def lap_input_stream(spark: SparkSession, landing_dir: str | TopicSource,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Laps, positions and drivers as one tagged stream (one writer owns the output)."""
    parts = [_tagged(feed_stream(spark, landing_dir, t, max_files_per_trigger), t)
             for t in ("lap_feed", "position_feed", "driver_feed")]
    return reduce(DataFrame.unionByName, parts)


def _history(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = schemas.FEED_SCHEMAS[table]
    return _read_batches(spark, f"{out_dir}/history/{table}", schema).select(*schema.fieldNames())


HELD = T.StructType([f for f in schemas.LAP.fields if f.name in (*schemas.LAP_KEY, "date_start")]
                    + [T.StructField("batch", T.LongType())])
WATERMARKS = "batch long, lap_max timestamp, position_max timestamp"


def _advance_watermarks(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int):
    """Running maxima of lap and position event times, kept per batch id.  Returns the
    watermark after this batch: the smaller of the two maxima minus the delay."""
    path = f"{out_dir}/watermarks"
    prev = None
    if _exists(spark, path):
        prev = spark.read.schema(WATERMARKS).parquet(path).where(F.col("batch") < batch_id) \
            .orderBy(F.col("batch").desc()).first()
    now = batch.agg(
        F.max(F.when(F.col("feed") == "lap_feed", F.col("date_start"))).alias("lap_max"),
        F.max(F.when(F.col("feed") == "position_feed", F.col("date"))).alias("position_max")).first()
    lap_max = max([t for t in (prev and prev["lap_max"], now["lap_max"]) if t is not None], default=None)
    pos_max = max([t for t in (prev and prev["position_max"], now["position_max"]) if t is not None],
                  default=None)
    spark.createDataFrame([(batch_id, lap_max, pos_max)], WATERMARKS).write.mode("overwrite") \
        .parquet(f"{path}/b={batch_id}")

    def mark(a, b):
        if a is None or b is None:
            return None
        return min(a, b) - timedelta(milliseconds=schemas.WATERMARK_DELAY_MS)
    return mark(lap_max, pos_max)


def affected_laps(laps: DataFrame, batch: DataFrame, released: DataFrame) -> DataFrame:
    """Keys of the laps that a batch can change: laps it brings or releases, laps that start at or after
    its first position message of their driver, and all laps of drivers with new details."""
    keyed = batch.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    since = keyed.where((F.col("feed") == "driver_feed") | ((F.col("feed") == "position_feed") & F.col("date").isNotNull())) \
        .groupBy(*schemas.KEY).agg(F.min("date").alias("_since"), F.bool_or(F.col("feed") == "driver_feed").alias("_all"))
    brought = lap_ops.complete_laps(batch.where(F.col("feed") == "lap_feed"))
    changed = laps.join(since, schemas.KEY).where(F.col("_all") | (F.col("date_start") >= F.col("_since")))
    return reduce(DataFrame.unionByName, [df.select(*schemas.LAP_KEY) for df in (brought, changed, released)]).distinct()


def hold_laps(spark: SparkSession, out_dir: str, laps: DataFrame, watermark, batch_id: int) -> DataFrame:
    """Laps held back so far that start at or before ``watermark``.  The others stay held, in one
    table for each batch."""
    path = f"{out_dir}/held"
    held = _read_batches(spark, path, HELD).where(F.col("batch") == batch_id - 1).drop("batch")
    all_held = held.unionByName(lap_ops.complete_laps(laps).select(*held.columns))
    due = F.coalesce(F.col("date_start") <= F.lit(watermark).cast("timestamp"), F.lit(False))
    all_held.where(~due).write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return all_held.where(due)


def enrich_batch_stream(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int,
                        block_rows: int = B, audit: bool = False, emit: str = "now",
                        limit_texts: bool = False) -> None:
    """Add the batch to the feed histories, recompute the laps that it can change, and replace their
    stored rows.  Positions, by far the longest feed, are read only from the slices of time in which
    those laps start; of laps and drivers, the messages of the touched drivers and sessions.

    ``emit="now"`` stores laps at once and corrects them later.  ``emit="watermark"``
    holds a lap until both input watermarks (greatest lap and position event time minus
    five seconds) have passed its start; laps released by an advancing watermark are
    stored in the batch that moves it.  With ``limit_texts`` laps whose driver texts exceed
    the column limits of a database go to the rejects only.

    Intermediate tables are written and read again.  Kept in memory, each would carry the plans of all
    before it, and planning would take longer than the work."""
    stage = f"{out_dir}/staging/driver_laps-{batch_id}"

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{stage}/{name}")
        return spark.read.schema(df.schema).parquet(f"{stage}/{name}")

    try:
        batch = keep("batch", batch)
        feeds = {t: batch.where(F.col("feed") == t).select(*schemas.FEED_SCHEMAS[t].fieldNames())
                 for t in ("lap_feed", "position_feed", "driver_feed")}
        for table in ("lap_feed", "driver_feed"):
            in_order(feeds[table], "session_key").write.mode("overwrite").parquet(
                _batch_folder(f"{out_dir}/history/{table}", batch_id))
        positions = PositionHistory(spark, f"{out_dir}/history")
        positions.add(pos_ops.keyed_positions(feeds["position_feed"]), batch_id)

        watermark, released = None, feeds["lap_feed"].limit(0)
        if emit == "watermark":
            watermark = _advance_watermarks(spark, out_dir, batch, batch_id)
            released = hold_laps(spark, out_dir, feeds["lap_feed"], watermark, batch_id)
        touched = batch.select(*schemas.KEY).unionByName(released.select(*schemas.KEY)).dropna().distinct()
        laps, drivers = (of_sessions(_history(spark, out_dir, t), touched).join(touched, schemas.KEY, "left_semi")
                         .dropDuplicates(["seq"]) for t in ("lap_feed", "driver_feed"))
        laps = lap_ops.complete_laps(laps)
        affected = keep("affected", affected_laps(laps, batch, released))
        if affected.isEmpty():
            return
        laps = keep("laps", laps.join(affected, schemas.LAP_KEY, "left_semi"))
        versions = keep("versions", positions.covering(laps, "date_start"))
        result = keep("result", lap_ops.driver_laps(laps, versions, drivers, block_rows))
        good = result.where(lap_ops.fits_store(result)) if limit_texts else result
        good = good.select(*schemas.DRIVER_LAP_COLUMNS, "first_seq")
        if emit == "watermark":
            good = good.where(F.col("date_start") <= F.lit(watermark).cast("timestamp"))
        store = LapStore(spark, f"{out_dir}/driver_laps", block_rows=block_rows)
        store.replace_keys(good, affected)
        if audit:
            # Ids of every live key after this batch, to show that ids never move.
            store.read().where("live").select(*schemas.LAP_KEY, "id", "first_null").write \
                .mode("overwrite").parquet(_batch_folder(f"{out_dir}/id_audit", batch_id))
        lap_ops.rejected_laps(result).write.mode("overwrite").parquet(
            _batch_folder(f"{out_dir}/driver_laps_rejects", batch_id))
    finally:
        discard(spark, stage)


def start_driver_laps(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      block_rows: int = B, audit: bool = False, emit: str = "now",
                      limit_texts: bool = False) -> StreamingQuery:
    stream = lap_input_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, "driver_laps",
                  lambda df, bid: enrich_batch_stream(spark, out_dir, df, bid, block_rows, audit,
                                                      emit, limit_texts),
                  f"{out_dir}/checkpoints/driver_laps", available_now)


def run_driver_laps(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                    max_files_per_trigger: int | None = None, block_rows: int = B,
                    audit: bool = False, emit: str = "now", limit_texts: bool = False) -> DataFrame:
    """Enrich laps continuously until the input is drained (see ``enrich_batch_stream``)."""
    start_driver_laps(spark, landing_dir, out_dir, max_files_per_trigger, True,
                      block_rows, audit, emit, limit_texts).awaitTermination()
    return LapStore(spark, f"{out_dir}/driver_laps").table()


def await_together(*queries: StreamingQuery) -> None:
    """Wait until all queries end; when one fails, stop the others at once and raise its error."""
    try:
        while any([not q.awaitTermination(1) for q in queries]):
            pass
    except Exception:
        for q in queries:
            q.stop()
        raise


def run_enrich_and_append(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Both sinks from one job: enriched laps upserted and race control appended, one
    checkpoint per sink; the job stops when any sink fails."""
    laps_q = start_driver_laps(spark, landing_dir, out_dir, max_files_per_trigger, limit_texts=True)
    ctl_q = start_append_control(spark, landing_dir, out_dir, max_files_per_trigger)
    await_together(laps_q, ctl_q)
    return LapStore(spark, f"{out_dir}/driver_laps").table()


def run_topics_to_store(spark: SparkSession, source: TopicSource, out_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """From raw broker messages to both stores, with unreadable messages kept apart.

    Drains what is there, or with ``available_now=False`` runs until stopped.  When one sink fails
    all stop.  Batch sizes and restarts do not change the stored values."""
    def keep_unreadable(batch: DataFrame, batch_id: int) -> None:
        unreadable(batch).write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/unreadable", batch_id))

    await_together(
        start_driver_laps(spark, source, out_dir, max_files_per_trigger, available_now, limit_texts=True),
        start_append_control(spark, source, out_dir, max_files_per_trigger, available_now),
        _start(source.messages(spark, max_files_per_trigger), "unreadable", keep_unreadable,
               f"{out_dir}/checkpoints/unreadable", available_now))
    return LapStore(spark, f"{out_dir}/driver_laps").table()


# --- lap pace windows --------------------------------------------------------------

PACE_PARTIALS = "session_key long, window_start timestamp, window_end timestamp, laps long, " \
                "timed long, total double"


def pace_batch(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int,
               minutes: int = 5) -> None:
    """Add the batch's complete, not yet counted lap messages to five-minute window partials.
    Late messages update their window; a replayed batch rewrites its own partials."""
    seen_path = f"{out_dir}/pace_seen"
    msgs = lap_ops.complete_laps(batch.dropDuplicates(["seq"]))
    if _exists(spark, seen_path):
        first, last = batch.agg(F.min("seq"), F.max("seq")).first()
        earlier = spark.read.parquet(seen_path).where((F.col("batch") != batch_id) & F.col("seq").between(first, last))
        msgs = unseen(msgs, earlier)
    stage = f"{out_dir}/staging/pace-{batch_id}"
    msgs.write.mode("overwrite").parquet(stage)
    msgs = spark.read.parquet(stage)
    msgs.select("seq", F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(
        _batch_folder(seen_path, batch_id))
    w = F.window("date_start", f"{minutes} minutes")
    ok = F.when(an.timed(), F.col("lap_duration"))
    msgs.groupBy("session_key", w.alias("w")).agg(
        F.count(F.lit(1)).alias("laps"), F.count(ok).alias("timed"), F.sum(ok).alias("total")
    ).select("session_key", F.col("w.start").alias("window_start"),
             F.col("w.end").alias("window_end"), "laps", "timed", "total") \
        .write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/pace_partials", batch_id))


def pace_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(spark, f"{out_dir}/pace_partials",
                          spark.createDataFrame([], PACE_PARTIALS).schema)
    return parts.groupBy("session_key", "window_start", "window_end").agg(
        F.sum("laps").alias("laps"),
        (F.sum("total") / F.sum("timed")).alias("mean_s"))


def run_lap_pace_windows(spark: SparkSession, landing_dir: str | TopicSource, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = feed_stream(spark, landing_dir, "lap_feed", max_files_per_trigger)
    _start(stream, "lap_pace_windows", lambda df, bid: pace_batch(spark, out_dir, df, bid),
           f"{out_dir}/checkpoints/lap_pace", True).awaitTermination()
    return pace_windows(spark, out_dir)


# --- serving sync ------------------------------------------------------------------

def sync_batch(spark: SparkSession, out_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Keep the arriving stored rows by batch and session, then bring the serving tables in step.

    A row that arrives again in a later batch replaces its earlier values; of several in one batch, the
    one with the latest event time counts.  A round reads what arrived since the last one; only a
    change of session reads that session's earlier rows."""
    stored, newest = {}, {}
    for name, (schema, time) in SERVING_TABLES.items():
        rows = batch.where(F.col("table") == name).groupBy("id").agg(
            F.max_by(F.struct(*schema.fieldNames()), F.struct(time, F.struct(*schema.fieldNames()))).alias("row")).select("row.*")
        in_order(rows, "session_key").write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/stored/{name}", batch_id))
        arrived = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        stored[name] = _read_batches(spark, f"{out_dir}/stored/{name}", arrived).withColumnRenamed("batch", "version")
        seen = T.StructType([schema[c] for c in ("session_key", "id", time)])
        top = srv_ops.newest_row(stored[name].where(F.col("version") == batch_id), time).select(*seen.fieldNames())
        top.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/newest/{name}", batch_id))
        newest[name] = _read_batches(spark, f"{out_dir}/newest/{name}", seen)
    current = srv_ops.current_session(newest["race_control"], newest["driver_laps"]).first()
    if current:
        Mirror(spark, f"{out_dir}/serving").sync(stored, current["session_key"])


def run_sync_serving(spark: SparkSession, landing_dir: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    laps = stored_stream(spark, landing_dir, "stored_laps", schemas.STORED_LAPS, max_files_per_trigger)
    ctl = stored_stream(spark, landing_dir, "stored_control", schemas.STORED_CONTROL,
                        max_files_per_trigger)
    wide = [f.name for f in schemas.STORED_LAPS.fields] + ["category", "flag", "message", "date"]

    def tag(df, name):
        cols = [F.lit(name).alias("table")]
        for c in dict.fromkeys(wide):
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast(schemas.FIELD_TYPES[c]).alias(c))
        return df.select(*cols)

    both = tag(laps, "driver_laps").unionByName(tag(ctl, "race_control"))
    _start(both, "sync_serving", lambda df, bid: sync_batch(spark, out_dir, df, bid),
           f"{out_dir}/checkpoints/sync_serving", True).awaitTermination()
    return Mirror(spark, f"{out_dir}/serving").served()


def id_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per lap key: distinct ids seen across batches and whether it was first stored without
    driver details (needs ``audit=True``)."""
    audit = spark.read.parquet(f"{out_dir}/id_audit")
    return audit.groupBy(*schemas.LAP_KEY).agg(
        F.count_distinct("id").alias("ids"), F.min_by("first_null", "batch").alias("first_null"))

