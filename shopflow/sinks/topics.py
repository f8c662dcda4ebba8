"""Publishing routed rows to message topics.

``write_topics`` uses Spark's Kafka sink: each row's ``topic`` column names its
topic, ``value`` is the message and an optional ``key`` the message key. Rows
of one key land in one topic partition (the producer hashes the key), so
writing keyed rows in ``seq`` order keeps change order per key. Kafka output is
at-least-once; consumers that need exactly-once de-duplicate on the record
position carried in the payload.

``write_topic_files`` writes the same rows for offline use, as one folder for each batch
and topic; rewriting a batch replaces it alone, so file output is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sinks.files import write_batch


def kafka_sink_options(bootstrap_servers: str, extra: dict[str, str] | None = None
                       ) -> dict[str, str]:
    """Options of the Kafka sink: idempotent, fully acknowledged producer writes."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers,
            "kafka.enable.idempotence": "true", "kafka.acks": "all"}
    opts.update(extra or {})
    return opts


def write_topics(rows: DataFrame, bootstrap_servers: str,
                 extra: dict[str, str] | None = None) -> None:
    """Send rows (topic, value[, key]) to their topics with the Kafka sink."""
    cols = [F.col("topic"), F.col("value").cast("string")]
    if "key" in rows.columns:
        cols.append(F.col("key").cast("string"))
    rows.select(*cols).write.format("kafka").options(
        **kafka_sink_options(bootstrap_servers, extra)).save()


def write_topic_files(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write rows as batch ``batch_id`` under ``root``, one folder per topic. Writing a batch
    again replaces it; what other batches wrote to the same topics stays."""
    write_batch(rows, root, batch_id, ["topic"])
