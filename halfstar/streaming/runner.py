"""Run streams with exactly-once semantics, so they can stop at any time without losing or duplicating rows.

Spark's checkpoint guarantees that an unfinished batch is replayed with the same batch number and rows. Handlers
must be idempotent: they use the batch number as the version of each table they write, and read only earlier
versions. A replayed batch then supersedes its previous attempt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.operators.ranking import greatest_per_key
from halfstar.session import session_defaults
from halfstar.sources.scratch import materialize, scratch_scope
from halfstar.sources.store import Store, Table

log = logging.getLogger(__name__)

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Applied to each stream unless already set on the session.
STREAM_DEFAULTS = {
    # Use RocksDB because deduplication state and per-user state grow too large for the JVM heap.
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


class StreamRunner:
    """Runs one job's streaming query. ``store`` holds its output tables and checkpoint.

    :param every: the trigger interval, such as ``"1 minute"``; None processes the available input and then stops.
    """

    def __init__(
        self, spark: SparkSession, job: str, output_dir: str | None, every: str | None
    ):
        self.store = Store(spark, output_dir)
        self._spark = spark
        self._job = job
        self._every = every
        self._checkpoint = self.store.root / "checkpoint" / job
        if other_jobs := set((self.store.root / "checkpoint").glob("*")) - {job}:
            raise ValueError(
                f"{output_dir} already belongs to the stream {other_jobs.pop()}"
            )

    def run(
        self,
        stream_df: DataFrame,
        handle: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``handle(batch_df, batch_no)`` for each micro-batch, blocking until the stream stops."""

        def on_batch(batch_df: DataFrame, batch_no: int) -> None:
            with scratch_scope(self._spark):
                # Materialize the batch so the stateful operators run exactly once. This also moves the rows out of
                # the stream's own session, where adaptive query execution is disabled.
                handle(materialize(batch_df, "batch", reader=self._spark), batch_no)
            log.info("%s finished batch %d", self._job, batch_no)

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
        writer = (
            writer.trigger(processingTime=self._every)
            if self._every
            else writer.trigger(availableNow=True)
        )
        query = _start_with_defaults(
            self._spark, writer.option("checkpointLocation", self._checkpoint.path)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self._checkpoint.contains("offsets/[0-9]*"):
            # No input has arrived yet. Write empty tables, which the first real batch will supersede.
            on_batch(self._spark.createDataFrame([], stream_df.schema), 0)


def append_updates(table: Table, rows: DataFrame, batch_no: int) -> None:
    """Append a batch's changed rows to a table, tagged with the batch number for :func:`read_latest`."""
    table.write(rows.withColumn("batch_no", F.lit(batch_no).cast("bigint")), batch_no)


def read_latest(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, by batch number."""
    return greatest_per_key(table.read_all(), keys, ["batch_no"]).drop("batch_no")


def _start_with_defaults(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with the streaming defaults temporarily applied to the session.

    A query copies the session config on start, so the original config can be restored immediately.
    """
    defaults = dict(STREAM_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock, session_defaults(spark, defaults):
        return writer.start()
