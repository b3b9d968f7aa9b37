"""Feed snapshots: the poller's view of the four feeds, re-expressed as DataFrame steps.

A poll cycle fetches race_control, position, drivers and laps; each fetch's body
is the whole JSON array of its feed for the latest session, so later polls
repeat earlier elements.  The poller's state machine becomes:

* **session events / epochs** -- the first element of each cycle's race-control
  array names the session; a change (or the first key) is an event and starts
  an epoch.  Events form one ordered sequence, walked with a blocked scan.
* **size marks** -- per feed and epoch, the largest array size seen so far;
  elements at ordinals at or above the mark are new.  A running maximum per
  (feed, epoch), again a blocked scan.
* **change suppression** -- a lap record passes when it differs from the
  previous record of its (driver, lap) key in the epoch.  A per-key "last
  earlier value" scan.

Only the new slice of each array is exploded where the job needs new elements,
so a cumulative snapshot is not re-exploded whole every poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.jsonfmt import JSON_OPTIONS, coerce, typed_field
from pitwall.functions.timefmt import normalise_time_text
from pitwall.operators import scan

TIME_FIELDS = ("date", "date_start")
LAPS = "laps"
RACE_CONTROL = "race_control"


def with_array(polls: DataFrame) -> DataFrame:
    """Readable fetches (status 200, body a JSON array) with ``_arr`` (array of VARIANT)."""
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    return polls.where(F.col("http_status") == 200).withColumn("_arr", arr) \
        .where(F.col("_arr").isNotNull())


def unreadable_fetches(polls: DataFrame) -> DataFrame:
    """Per feed: fetches that gave no array (failed status, null body, error object, junk)."""
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    bad = (F.col("http_status") != 200) | arr.isNull()
    return polls.groupBy("feed").agg(F.count(F.when(bad, True)).alias("unreadable_fetches"))


def elements(readable: DataFrame, start: Column | None = None) -> DataFrame:
    """One row per array element (``ordinal`` 0-based, ``el`` VARIANT); with ``start``, only
    elements at ordinals >= start."""
    if start is None:
        return readable.select("*", F.posexplode("_arr").alias("ordinal", "el")).drop("_arr")
    part = F.slice("_arr", start + 1, F.greatest(F.size("_arr") - start, F.lit(0)))
    exploded = readable.select("*", F.posexplode(part).alias("_pos", "el")).drop("_arr")
    return exploded.withColumn("ordinal", (F.col("_pos") + start).cast("int")).drop("_pos")


def field_variant(el: Column, name: str) -> Column:
    """The element's field as a VARIANT; SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(el, F.lit(f"$.{name}"), "variant")


def normalised_field(el: Column, name: str) -> Column:
    """A time field with its text normalised; other values unchanged (as VARIANT)."""
    v = field_variant(el, name)
    text = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v) == "STRING",
                  normalise_time_text(text).cast("variant")).otherwise(v)


def record(el: Column, feed: str, normalise: bool = True) -> Column:
    """The whitelisted fields of ``feed`` as a struct of VARIANTs (absent fields null)."""
    parts = []
    for name in schemas.FEED_FIELDS[feed]:
        if normalise and name in TIME_FIELDS:
            parts.append(normalised_field(el, name).alias(name))
        else:
            parts.append(field_variant(el, name).alias(name))
    return F.struct(*parts)


def record_json(rec: Column) -> Column:
    """JSON text of a record with every field written (nulls included), in field order."""
    return F.to_json(rec, JSON_OPTIONS)


def typed_lap(rec: Column) -> list[Column]:
    """The six lap fields typed as the lap feed declares them; date_start stays text."""
    cols = []
    for name in schemas.LAP_FIELDS:
        if name == "date_start":
            cols.append(F.try_variant_get(rec[name], "$", "string").alias(name))
        else:
            cols.append(coerce(rec[name], schemas.FIELD_TYPES[name]).alias(name))
    return cols


def fetch_table(readable: DataFrame) -> DataFrame:
    """One light row per readable fetch: fetch_id, cycle, feed, size, and for race-control
    fetches the session_key of element 0 (``first_key``; null when it lacks one)."""
    first = F.element_at("_arr", 1)
    return readable.select(
        "fetch_id", "cycle", "feed", F.size("_arr").alias("size"),
        F.when(F.size("_arr") > 0, typed_field(first, "session_key", T.LongType()))
        .alias("first_key"))


def cycle_keys(fetches: DataFrame) -> DataFrame:
    """Per cycle with a non-empty race-control array: its fetch_id and session_key."""
    return fetches.where((F.col("feed") == RACE_CONTROL) & (F.col("size") > 0)).select(
        "cycle", "fetch_id", F.col("first_key").alias("session_key"))


def session_events(fetches: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Keyed cycles with ``event`` (a new session starts) and ``epoch`` (events so far).

    A cycle emits when no session is set, or its key differs from the current one.  A
    null key is compared like a value but leaves no session set, so the next keyed cycle
    emits again.
    """
    keyed = scan.seq_blocks(cycle_keys(fetches), "cycle", block_rows)
    walked = scan.prefix_last(keyed, [], [F.col("cycle")],
                              F.struct(F.col("session_key").alias("k")), "_prev", inclusive=False)
    same = F.col("_prev").isNotNull() & F.col("_prev.k").isNotNull() & \
        F.col("session_key").isNotNull() & (F.col("_prev.k") == F.col("session_key"))
    flagged = walked.withColumn("event", ~same).drop("_prev")
    counted = scan.prefix_sum(flagged, [], [F.col("cycle")], F.col("event").cast("int"), "epoch")
    return counted.drop(scan.BLOCK).withColumn("epoch", F.col("epoch").cast("int"))


def fetch_epochs(fetches: DataFrame, events: DataFrame,
                 block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each fetch with the epoch in force at its cycle (0 before the first event)."""
    ev = events.select("cycle", F.lit(0).alias("_side"), F.col("epoch").alias("_e"),
                       F.lit(None).cast("long").alias("fetch_id"))
    fx = fetches.select("cycle", F.lit(1).alias("_side"), F.lit(None).cast("int").alias("_e"),
                        "fetch_id")
    both = scan.seq_blocks(ev.unionByName(fx), "cycle", block_rows)
    walked = scan.prefix_last(both, [], [F.col("cycle"), F.col("_side")], F.col("_e"), "epoch")
    got = walked.where(F.col("_side") == 1).select(
        "fetch_id", F.coalesce("epoch", F.lit(0)).cast("int").alias("epoch"))
    return fetches.join(got, "fetch_id", "inner")


def with_marks(epoched: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds ``mark``: the largest size of earlier fetches of the feed in the epoch (0)."""
    sized = scan.seq_blocks(epoched, "fetch_id", block_rows)
    walked = scan.prefix_max(sized, ["feed", "epoch"], [F.col("fetch_id")], F.col("size"), "_m")
    return walked.withColumn("mark", F.coalesce("_m", F.lit(0)).cast("int")).drop("_m", scan.BLOCK)


def marked_fetches(polls: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Light per-fetch table of readable fetches with epoch, size and mark."""
    fetches = fetch_table(with_array(polls))
    events = session_events(fetches, block_rows)
    return with_marks(fetch_epochs(fetches, events, block_rows), block_rows)


def with_fetch(arrays: DataFrame, fetches: DataFrame) -> DataFrame:
    """``arrays`` with the columns of their fetch.  Bodies compress to a hundredth in a file, so Spark would
    take them for a small table and broadcast them; a merge join keeps them on the executors."""
    return arrays.join(fetches.hint("merge"), "fetch_id", "inner")


def new_elements(polls: DataFrame, marked: DataFrame) -> DataFrame:
    """Elements at ordinals at or above their fetch's mark, with epoch; only the new slice of
    each array is exploded."""
    growing = marked.where(F.col("size") > F.col("mark")).select("fetch_id", "epoch", "mark")
    arrays = with_array(polls).select("fetch_id", "feed", "cycle", "_arr")
    return elements(with_fetch(arrays, growing), F.col("mark"))


def changed_records(recs: DataFrame, block_rows: int = scan.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lap records (``rec`` struct, ``fetch_id``, ``ordinal``, ``epoch``) that are the first of
    their (driver_number, lap_number) key in the epoch or differ from the key's previous
    record (null equals null).  Adds nothing; keeps the passing rows."""
    key = F.to_json(F.struct(F.col("rec.driver_number").alias("d"),
                             F.col("rec.lap_number").alias("l"),
                             F.col("epoch").alias("e")), JSON_OPTIONS)
    text = record_json(F.col("rec"))
    keyed = scan.seq_blocks(recs.withColumn("_key", key).withColumn("_txt", text), "fetch_id",
                            block_rows)
    walked = scan.prefix_last(keyed, ["_key"], [F.col("fetch_id"), F.col("ordinal")],
                              F.col("_txt"), "_prev", inclusive=False)
    return walked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_txt"))) \
        .drop("_key", "_txt", "_prev", scan.BLOCK)


def complete_record(rec: Column, feed: str) -> Column:
    """True when no whitelisted field of the record is null (JSON null or absent)."""
    ok = F.lit(True)
    for name in schemas.FEED_FIELDS[feed]:
        v = rec[name]
        ok = ok & v.isNotNull() & (F.schema_of_variant(v) != "VOID")
    return F.coalesce(ok, F.lit(False))
