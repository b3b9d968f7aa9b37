"""Record types, declared once.

Each feed record is a flat struct.  ``seq`` is the arrival order (broker
offset or snapshot position) that every order-dependent operator uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["session_key", "driver_number"]
LAP_KEY = ["session_key", "driver_number", "lap_number"]

POSITION_FIELDS = ["session_key", "driver_number", "date", "position"]
DRIVER_FIELDS = ["session_key", "driver_number", "name_acronym", "team_name", "team_colour"]
CONTROL_FIELDS = ["session_key", "date", "category", "flag", "message"]
LAP_FIELDS = ["session_key", "date_start", "driver_number", "lap_duration", "lap_number", "st_speed"]

# Field whitelist per snapshot feed, in the order the poller publishes them.
FEED_FIELDS = {
    "position": POSITION_FIELDS,
    "drivers": DRIVER_FIELDS,
    "race_control": CONTROL_FIELDS,
    "laps": LAP_FIELDS,
}

# Feed name -> broker topic.
TOPIC_PREFIX = "f1-"
FEED_TOPICS = {feed: TOPIC_PREFIX + feed for feed in FEED_FIELDS}
CONTROL_TOPIC = "f1-control"
CHANGELOG_TOPIC = "f1-position-deduped"

# Typed table name -> snapshot feed name.
TABLE_FEEDS = {
    "position_feed": "position",
    "driver_feed": "drivers",
    "control_feed": "race_control",
    "lap_feed": "laps",
}

# Event-time column per typed table (drivers have none).
EVENT_TIME = {"position_feed": "date", "lap_feed": "date_start", "control_feed": "date"}

FIELD_TYPES = {
    "seq": T.LongType(),
    "session_key": T.LongType(),
    "driver_number": T.IntegerType(),
    "date": T.TimestampType(),
    "date_start": T.TimestampType(),
    "position": T.IntegerType(),
    "name_acronym": T.StringType(),
    "team_name": T.StringType(),
    "team_colour": T.StringType(),
    "category": T.StringType(),
    "flag": T.StringType(),
    "message": T.StringType(),
    "lap_duration": T.DoubleType(),
    "lap_number": T.IntegerType(),
    "st_speed": T.IntegerType(),
    "id": T.LongType(),
    "action": T.StringType(),
}


def struct_of(fields, seq: bool = True) -> T.StructType:
    names = (["seq"] if seq else []) + list(fields)
    return T.StructType([T.StructField(n, FIELD_TYPES[n], True) for n in names])


POSITION = struct_of(POSITION_FIELDS)
DRIVER = struct_of(DRIVER_FIELDS)
CONTROL = struct_of(CONTROL_FIELDS)
LAP = struct_of(LAP_FIELDS)
FEED_SCHEMAS = {"position_feed": POSITION, "driver_feed": DRIVER,
                "control_feed": CONTROL, "lap_feed": LAP}

STORED_LAP_COLUMNS = ["id", "session_key", "date_start", "driver_number", "lap_duration",
                      "lap_number", "st_speed", "position", "name_acronym", "team_name",
                      "team_colour"]
STORED_CONTROL_COLUMNS = ["id", "session_key", "date", "category", "flag", "message"]
DRIVER_LAP_COLUMNS = STORED_LAP_COLUMNS[1:]

STORED_LAPS = T.StructType([T.StructField(n, FIELD_TYPES[n], n != "id" and n != "session_key")
                            for n in STORED_LAP_COLUMNS])
STORED_CONTROL = T.StructType([T.StructField(n, FIELD_TYPES[n], n != "id" and n != "session_key")
                               for n in STORED_CONTROL_COLUMNS])

# Store column limits, in characters: driver texts hold 255, category and flag 50.
DRIVER_TEXT_LIMIT = 255
CONTROL_TEXT_LIMIT = 50

# Race-control message that marks the end of a session, matched exactly.
END_MESSAGE = "CHEQUERED FLAG"

# Watermark delay on every event-time stream.
WATERMARK_DELAY = "5 seconds"
WATERMARK_DELAY_MS = 5000
