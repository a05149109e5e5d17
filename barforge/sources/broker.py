"""Trade topics on a message broker (Kafka), read and written with Spark's
Kafka source and sink.

The rest of the library reads topics as landed files with the columns
``msg_offset, msg_partition, msg_ts, key, value``; these functions give a
broker topic the same shape, so every decoder, consumer and stream job runs
unchanged on either. They need the ``spark-sql-kafka`` package on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _as_messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting: str = "earliest") -> DataFrame:
    """A broker topic as a batch DataFrame of trade messages."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return _as_messages(raw)


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 starting: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A broker topic as a stream of trade messages.

    ``max_offsets_per_trigger`` bounds a micro-batch, and with it the rows a
    stateful operator sees for one key at once.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _as_messages(reader.load())


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` messages; the broker keeps a key in one partition."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def stream_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` messages as it grows."""
    return (messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
