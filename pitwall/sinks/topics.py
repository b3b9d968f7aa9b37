"""Topic sink: messages to Kafka, or to files partitioned by topic and run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None, run: int = 0) -> None:
    """Write messages (``topic``, ``key``, ``value`` and whatever else the files should hold).

    With ``kafka_options`` (needs the Kafka connector on the classpath) they go to the broker.
    Otherwise they are Parquet under ``path/topic=.../run=...``, where a run that is repeated replaces
    its own messages, so each stays there once."""
    if kafka_options:
        messages.selectExpr("topic", "CAST(key AS STRING) AS key", "value") \
            .write.format("kafka").options(**kafka_options).save()
        return
    messages.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("topic", "run").parquet(path)
