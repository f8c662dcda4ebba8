"""Starting streams, and the record ledger that drops archived copies across batches.

Jobs run every five seconds by default, or in ``available_now`` mode for
backfills: every record available at start is processed, in as many batches as
the source limits allow, and the query then stops. Progress lives in the
query's checkpoint; a restarted query continues after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopflow.operators.ranges import RANGES, merge_ranges, outside_ranges, ranges_of
from shopflow.sinks.files import read_batch, write_batch

#: The micro-batch interval of the live jobs.
BATCH_INTERVAL = "5 seconds"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str = BATCH_INTERVAL,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; ``trigger`` is an interval such as
    ``"5 seconds"`` or ``"available_now"``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def first_copies(records: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    """Records of this batch not already processed by an earlier batch, once each.

    ``ledger_root`` keeps, for each batch, the ranges of offsets processed up to it. A batch reads
    only those of the batch before, and writes its own: the cost follows the gaps in what was
    read, not the history. Replaying a batch gives the same answer, and the returned frame may be
    recomputed after the ranges are written.
    """
    done = read_batch(records.sparkSession, ledger_root, batch_id - 1, RANGES)
    fresh = outside_ranges(records.dropDuplicates(["topic", "partition", "offset"]), done)
    write_batch(merge_ranges(done.unionByName(ranges_of(records))), ledger_root, batch_id)
    return fresh


def start_preview(rows: DataFrame, trigger: str = BATCH_INTERVAL, num_rows: int = 20
                  ) -> StreamingQuery:
    """Print each micro-batch's first rows and its row count to the console.

    A debugging sink: it keeps no checkpoint of its own and writes nowhere else.
    """
    writer = (rows.writeStream.format("console").option("numRows", str(num_rows))
              .option("truncate", "false"))
    if trigger == "available_now":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()
