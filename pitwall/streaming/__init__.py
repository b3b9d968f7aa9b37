"""Structured Streaming jobs built on the batch operators.

Sources are file streams of Parquet landed per table (``<landing>/<table>/``);
with a Kafka connector on the classpath the same jobs take ``readStream.format
("kafka")`` decoded with ``pitwall.sources.topics``.  Every job runs its work in
``foreachBatch`` and writes idempotently per batch id, so a batch replayed after
a failure changes nothing, and each query keeps its own checkpoint under the
shared folder.
"""
