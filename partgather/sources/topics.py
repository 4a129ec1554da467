"""Reading and writing topics on a Kafka broker.

Spark's Kafka source delivers exactly the columns of
:data:`partgather.sources.tables.RECORD_SCHEMA` (key and value bytes, topic,
partition, offset, timestamp, timestampType, headers), so every decoder and
gatherer in this package takes broker records and file-backed records alike.
The file-backed path is what the tests exercise; these functions need the
``spark-sql-kafka`` package on the classpath and are not exercised by the
test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_PATTERN = r"parts\.in\.[0-9]+"


def read_topics(
    spark: SparkSession, servers: str, pattern: str = TOPIC_PATTERN, streaming: bool = True, **options: str
) -> DataFrame:
    """Records of every topic matching ``pattern``; a stream, or a batch read
    of the topics' current contents. Extra ``options`` go to the source
    (for example ``startingOffsets``)."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribePattern", pattern)
    if streaming:
        reader = reader.option("includeHeaders", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def publish_to_topics(records: DataFrame, servers: str) -> None:
    """Write ``topic, key, value`` rows to the broker, one record each. The
    write raises when the broker rejects it. Spark's Kafka sink delivers at
    least once: a retried task can write a record twice, which the gatherer
    absorbs, because a repeated part counts once."""
    records.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()
