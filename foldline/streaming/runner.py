"""Run a feed stream through ``foreachBatch``, applying each feed batch once.

Structured Streaming tracks source offsets in the query checkpoint, but a
micro-batch can be delivered again after a failure and a producer can deliver
a feed batch twice. Each job therefore keeps a ledger of applied feed batch
ids (the commit rows of its model store or output table). A micro-batch takes a bounded
number of files; its lines wait until their feed batch is complete (see
:mod:`foldline.streaming.arrivals`). Complete batches that aren't in the ledger are decoded
once and handed to the job in ascending order, which commits each of them.

Scorers need none of this: a row's prediction depends on nothing else. They run as plain
append streams into Spark's own file sink, which adds the output of a micro-batch once.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.operators.common import collect_bounded
from foldline.sources import feed
from foldline.sources.small_files import append_rows, exists
from foldline.streaming.arrivals import Arrivals, FeedSource

MAX_LEDGER = 10_000_000
STOP_MARKER = "foldline: batch or time limit reached"


class BatchSink:
    """Output table with a ledger of committed batch ids.

    Every write appends its rows tagged with a new attempt id, then appends one
    ledger row per batch naming that attempt. Readers keep, for each batch, the
    rows of its newest attempt, so a replayed batch replaces its rows instead of
    adding to them, and rows of an attempt that never committed stay invisible.
    """

    LEDGER = T.StructType([T.StructField("batch_id", T.LongType()),
                           T.StructField("_attempt", T.StringType()),
                           T.StructField("seq", T.LongType()),
                           T.StructField("committed_at", T.TimestampNTZType())])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.data_path = os.path.join(root, "data")
        self.ledger_path = os.path.join(root, "ledger")
        self.schema = schema
        self.stored_schema = T.StructType(list(schema.fields) + [T.StructField("_attempt", T.StringType())])

    def applied(self) -> set[int]:
        if not exists(self.spark, self.ledger_path):
            return set()
        rows = collect_bounded(self.spark.read.schema(self.LEDGER).parquet(self.ledger_path)
                               .select("batch_id").distinct(), MAX_LEDGER, "ledger")
        return {int(r[0]) for r in rows}

    def write(self, rows: DataFrame, batch_ids: list[int]) -> None:
        if not batch_ids:
            return
        attempt = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames()).withColumn("_attempt", F.lit(attempt))
         .write.mode("append").parquet(self.data_path))
        self.commit(batch_ids, attempt)

    def commit(self, batch_ids: list[int], attempt: str) -> None:
        now, seq = datetime.now(), time.time_ns()
        append_rows(self.spark, self.ledger_path, [(int(b), attempt, seq, now) for b in batch_ids], self.LEDGER)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], self.schema)
        ledger = self.spark.read.schema(self.LEDGER).parquet(self.ledger_path)
        newest = Window.partitionBy("batch_id").orderBy(F.col("seq").desc())
        current = (ledger.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
                   .select("batch_id", "_attempt"))
        if not exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(self.stored_schema).parquet(self.data_path)
        return (data.join(current, ["batch_id", "_attempt"], "left_semi")
                .select(*self.schema.fieldNames()))


class StagedBatches:
    """The decoded lines of complete feed batches, kept while a job applies them."""

    def __init__(self, decoded: DataFrame, batch_ids: list[int], deadline: float | None = None):
        self.decoded = decoded
        self.batch_ids = batch_ids
        self.deadline = deadline

    def in_time(self) -> Iterator[int]:
        """The batch ids in order, until the run's time is up; the first one always, so that every run gets on."""
        for b in self.batch_ids:
            yield b
            if _is_over(self.deadline):
                return

    def each(self) -> Iterator[StagedBatches]:
        """The batches one by one, in order."""
        for b in self.batch_ids:
            yield StagedBatches(self.decoded.where(F.col("batch_id") == b), [b])

    def all(self) -> DataFrame:
        return self.decoded


def _is_over(deadline: float | None) -> bool:
    return deadline is not None and time.monotonic() >= deadline


class _StopRequested(Exception):
    pass


def run_feed_job(spark: SparkSession, source: str | FeedSource, checkpoint: str, staging: str,
                 applied: Callable[[], set[int]], apply: Callable[[StagedBatches], None],
                 max_batches: int | None = None, processing_time: str | None = None, timeout: float | None = None) -> bool:
    """Run the stream until the source is drained (or ``max_batches`` feed batches
    were applied in this run). Returns True when nothing complete is left.

    ``applied`` returns the ledger; ``apply`` processes complete new batches
    and commits each of them. With ``processing_time`` the query triggers on that
    interval. After ``timeout`` seconds the run ends between two feed batches, if ``apply``
    takes them from ``in_time``, or else after those at hand; the next run does the rest.
    """
    source = FeedSource(source) if isinstance(source, str) else source
    arrivals = Arrivals(spark, source, staging)
    deadline = None if timeout is None else time.monotonic() + timeout
    left, taken = [max_batches], []

    def deliver(drained: bool) -> bool:
        """Apply what is complete; whether that was all of it."""
        todo = arrivals.complete(applied(), drained)
        now = todo if left[0] is None else todo[:left[0]]
        if now:
            decoded = feed.decode_feed(arrivals.take(now)).persist()
            try:
                apply(StagedBatches(decoded, now, deadline))
            finally:
                decoded.unpersist()
            if left[0] is not None:
                left[0] -= len(now)
        return not set(todo) - applied()

    def handle(df: DataFrame, epoch_id: int) -> None:
        # A micro-batch that is stopped stays open in the checkpoint, so the next run gets it again. The
        # first one is always taken, so that every run gets on.
        if taken and _is_over(deadline):
            raise _StopRequested(STOP_MARKER)
        arrivals.add(df, epoch_id)
        taken.append(epoch_id)
        if not deliver(False):
            raise _StopRequested(STOP_MARKER)

    writer = source.stream(spark).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    try:
        if processing_time:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    except StreamingQueryException as e:
        if STOP_MARKER in str(e):
            return False
        raise
    return deliver(True)


def append_stream(spark: SparkSession, source: str | FeedSource, rows: Callable[[DataFrame], DataFrame], checkpoint: str,
                  output: str, keys: list[str]) -> DataFrame:
    """The table that ``rows`` makes of a feed's decoded lines, row by row, appended to ``output`` as they come.

    The file sink logs the files of every micro-batch with its progress, so a stopped stream goes on without loss or
    repeats. A feed may hold a line twice itself; readers get one row for each of ``keys``.
    """
    source = FeedSource(source) if isinstance(source, str) else source
    out = rows(feed.decode_feed(source.stream(spark)))
    query = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(out.schema).parquet(output).dropDuplicates(keys)
