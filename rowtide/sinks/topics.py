"""Writing keyed messages to a message topic (needs the Kafka connector)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_to_topic(messages: DataFrame, servers: str, options: dict[str, str] | None = None) -> None:
    """Send (topic, key, value) rows, e.g. from keyed record encoding, to their topics.

    Each row goes to the topic named in its ``topic`` column; the key decides
    the topic partition, so rows with one key keep their order.
    """
    writer = messages.select("topic", "key", "value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
