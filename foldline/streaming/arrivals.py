"""Feed lines that have arrived, kept until their feed batch is complete.

A micro-batch takes some of the files that are there, so it may hold parts of several feed
batches. Its lines are written once under the staging folder of the job, one folder per
micro-batch and attempt, and a small log says which feed batches each folder has. A micro-batch
that is delivered again after a failure gets a new folder, which replaces the old one.

Text files have no columns for batch and line. They are named ``<batch id>-<part>-of-<parts>.txt``,
and a line's number is its place in the parts of its batch, however the files were split.
"""

from __future__ import annotations

import glob as globmod
import os
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldline.operators.common import bounded_broadcast, collect_bounded
from foldline.schemas import FEED_SCHEMA
from foldline.sources.small_files import append_rows, exists, file_system

MAX_BATCHES_PER_TRIGGER = 1_000_000
MAX_LOG = 100_000_000
TEXT_NAME = r"(\d+)-(\d+)-of-(\d+)\.txt$"
LONG, TEXT = T.LongType(), T.StringType()
PLACES = [T.StructField(n, LONG) for n in ("part", "block", "place")]
ARRIVED = T.StructType([T.StructField("epoch", LONG), T.StructField("seq", LONG), T.StructField("folder", TEXT),
                        T.StructField("batch_id", LONG), T.StructField("part", LONG)])
TAKEN = T.StructType([T.StructField("batch_id", LONG), T.StructField("epoch", LONG), T.StructField("seq", LONG)])


@dataclass(frozen=True)
class FeedSource:
    """Where feed lines come from: a landing folder of Parquet files, one such file, or a folder of text files.

    A micro-batch takes at most ``files_per_trigger`` files, or all that are there.
    """

    path: str
    text: bool = False
    files_per_trigger: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """The lines as a stream with the declared feed schema, with the part and the block of the file for text."""
        reader = spark.readStream
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        if self.text:
            name = lambda k: F.regexp_extract(F.col("_metadata.file_name"), TEXT_NAME, k)
            return (reader.option("lineSep", "\n").option("pathGlobFilter", "*-of-*.txt").text(self.path)
                    .where(name(1) != "").select(name(1).cast("long").alias("batch_id"), "value", name(2).cast("long").alias("part"),
                                                 F.col("_metadata.file_block_start").alias("block")))
        path = self.path
        fs, p = file_system(spark, path)
        if fs.exists(p) and fs.getFileStatus(p).isFile():
            head, tail = os.path.split(path)
            # A pattern that matches only this file makes a file usable as a stream source.
            path = os.path.join(head, globmod.escape(tail[:-1]) + f"[{tail[-1]}]")
        return reader.schema(FEED_SCHEMA).parquet(path)

    def delivered(self, spark: SparkSession) -> dict[int, dict[int, tuple[int, bool]]]:
        """For each batch of a text folder, the parts that are there: of how many, and whether one is empty."""
        fs, p = file_system(spark, self.path)
        found: dict[int, dict[int, tuple[int, bool]]] = {}
        for status in fs.listStatus(p):
            name = re.search(TEXT_NAME, status.getPath().getName())
            if name:
                batch, part, parts = map(int, name.groups())
                found.setdefault(batch, {})[part] = (parts, status.getLen() == 0)
        return found


class Arrivals:
    """The lines that one job has received, under its staging folder."""

    def __init__(self, spark: SparkSession, source: FeedSource, staging: str):
        self.spark, self.source, self.staging = spark, source, staging
        self.schema = T.StructType(([*FEED_SCHEMA.fields] if not source.text else [FEED_SCHEMA["batch_id"], FEED_SCHEMA["value"], *PLACES]))
        rows = self._log("arrived", ARRIVED)
        newest = {r.epoch: r.folder for r in sorted(rows, key=lambda r: r.seq)}
        self.rows = [tuple(r) for r in rows if newest[r.epoch] == r.folder]

    def _log(self, name: str, schema: T.StructType) -> list:
        path = os.path.join(self.staging, name)
        return collect_bounded(self.spark.read.schema(schema).parquet(path), MAX_LOG, name) if exists(self.spark, path) else []

    def add(self, lines: DataFrame, epoch: int) -> None:
        """Keep the lines of a micro-batch."""
        if self.source.text:
            lines = lines.withColumn("place", F.monotonically_increasing_id())
        folder = f"{epoch}-{uuid.uuid4().hex}"
        path = os.path.join(self.staging, "lines", folder)
        lines.select(*self.schema.names).write.parquet(path)
        part = F.col("part") if self.source.text else F.lit(None).cast("long")
        present = collect_bounded(self.spark.read.schema(self.schema).parquet(path).select("batch_id", part.alias("part")).distinct(),
                                  MAX_BATCHES_PER_TRIGGER, "batch ids")
        rows = [(epoch, time.time_ns(), folder, r.batch_id, r.part) for r in present]
        append_rows(self.spark, os.path.join(self.staging, "arrived"), rows, ARRIVED)
        self.rows = [r for r in self.rows if r[0] != epoch] + rows

    def complete(self, applied: set[int], drained: bool) -> list[int]:
        """The batches that can be applied now, in ascending order.

        A batch of text files is complete when all of its parts have been read, and waits for lower
        ones. Other feeds don't say how many files a batch has: theirs are complete when
        everything that was there has been read.
        """
        present = {r[3] for r in self.rows} - applied
        if not self.source.text:
            return sorted(present) if drained else []
        read = {(r[3], r[4]) for r in self.rows}
        ready = []
        for batch, parts in sorted(self.source.delivered(self.spark).items()):
            if batch in applied:
                continue
            if len(parts) < next(iter(parts.values()))[0] or any((batch, k) not in read for k, (_, empty) in parts.items() if not empty):
                break
            if batch in present:
                ready.append(batch)
        return ready

    def take(self, batch_ids: list[int]) -> DataFrame:
        """The lines of ``batch_ids`` (batch_id, line_no, value), each once."""
        last = max((r[0] for r in self.rows), default=-1)
        append_rows(self.spark, os.path.join(self.staging, "taken"), [(b, last, time.time_ns()) for b in batch_ids], TAKEN)
        wanted = set(batch_ids)
        lines = self._lines({r[2] for r in self.rows if r[3] in wanted})
        if {r[3] for r in self.rows} != wanted:
            lines = lines.where(F.col("batch_id").isin(batch_ids))
        return lines if self.source.text else lines.dropDuplicates(["batch_id", "line_no"])

    def _lines(self, folders: set[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], FEED_SCHEMA)
        lines = self.spark.read.schema(self.schema).parquet(*(os.path.join(self.staging, "lines", f) for f in sorted(folders)))
        if not self.source.text:
            return lines
        # A block's lines are consecutive where it was read; its first number follows from the blocks before it.
        blocks = lines.groupBy("batch_id", "part", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        before = F.sum("n").over(Window.partitionBy("batch_id").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1))
        starts = blocks.select("batch_id", "part", "block", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
        return lines.join(bounded_broadcast(starts), ["batch_id", "part", "block"]).select(
            "batch_id", (F.col("place") + F.col("shift")).alias("line_no"), "value")

    def late(self) -> DataFrame:
        """Lines that came after their batch had been applied, and that it didn't have; they change no model.

        A batch of text files is applied with all of its parts, so it has none.
        """
        taken = {r.batch_id: r.epoch for r in sorted(self._log("taken", TAKEN), key=lambda r: r.seq)}
        if self.source.text or not any(r[0] > taken.get(r[3], r[0]) for r in self.rows):
            return self.spark.createDataFrame([], FEED_SCHEMA)
        limits = self.spark.createDataFrame(list(taken.items()), "batch_id long, last long")
        came = F.regexp_extract(F.col("_metadata.file_path"), r"/lines/(\d+)-", 1).cast("long")
        lines = self._lines({r[2] for r in self.rows}).select("*", came.alias("came")).join(bounded_broadcast(limits), "batch_id")
        keys = ["batch_id", "line_no"]
        return (lines.where("came > last").join(lines.where("came <= last").select(keys), keys, "left_anti")
                .select(*FEED_SCHEMA.names).dropDuplicates(keys))
