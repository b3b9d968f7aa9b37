"""pitwall: keyed, time-stamped race-timing data on Spark.

Turns repeated JSON feed snapshots into change streams, keeps the latest state
per key, stamps laps with the race position in force at lap start (an as-of
join) and with team details, upserts the result into a keyed store, appends
race-control messages, and keeps serving tables in step with the current
session.  Every job is a DataFrame plan; the streaming jobs reuse the batch
operators inside ``foreachBatch``.
"""

__version__ = "0.1.0"
