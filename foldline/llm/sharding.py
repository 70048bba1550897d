"""Near-equal shards of a table by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together. Records drawn with
a chance in proportion to their size give quantiles of that order, which cut it into many
small ranges. A range that a frequent text overfills is subdivided by row. Running sizes over
the ranges, then within each, say where a record lies in the whole, and so its shard.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.tables import written


def size_splitters(sized: DataFrame, ranges: int, samples: int = 100_000) -> tuple[list[int], int]:
    """Quantiles of ``_key`` weighted by ``size``, from about ``samples`` draws, and the total size.

    A key that fills several quantiles gets a range to itself.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    # Each row is drawn as often as its share of the size asks, on average.
    draws = F.floor(F.col("size") * (samples / max(total, 1)) + F.rand(17)).cast("int")
    drawn = sized.select(F.explode(F.array_repeat("_key", draws)).alias("_key"))
    cuts = drawn.agg(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 20_000)).first()[0]
    alone = [k for k, n in Counter(cuts or []).items() if n > 1]
    return sorted({*(cuts or []), *(k - 1 for k in alone)}), total


def range_of(key: str, cuts: list[int], step: int = 32) -> Column:
    """How many of the sorted ``cuts`` are below ``key``: first every ``step``-th is counted, then those between."""
    every, coarse = F.lit(cuts), F.lit(cuts[step - 1::step])
    if not cuts:
        return F.lit(0)
    skipped = F.size(F.filter(coarse, lambda c: c < F.col(key))) * step if len(cuts) >= step else F.lit(0)
    return (skipped + F.size(F.filter(F.slice(every, skipped + 1, step), lambda c: c < F.col(key)))).cast("int")


def shard_by_size(docs: DataFrame, shards: int, ranges: int = 1024) -> DataFrame:
    """Each row's (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's bytes plus 1; a null text has none. Shards have sizes as equal as
    whole rows allow, give or take one part in ``ranges`` of the total at either end, since
    equal texts stay together unless they are more than that. ``slot`` counts a shard's rows
    from 0. Rows of one doc_id, or without one, are separate rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key"),
                                F.monotonically_increasing_id().alias("_row")), "sharding")
    cuts, total = size_splitters(sized, ranges)
    ranged = sized.withColumn("_range", range_of("_key", cuts))
    share = max(total / ranges, 1)
    load = ranged.groupBy("_range").agg(F.sum("size").alias("_load"))
    parts = load.select("_range", F.when(F.col("_load") > 2 * share, F.ceil(F.col("_load") / share)).otherwise(1).cast("int").alias("_parts"))
    # There are at most about twice as many parts as ranges, so one task can add them up.
    dealt = (ranged.join(F.broadcast(parts), "_range")
             .withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")))
             # In a subdivided range rows are placed one by one, elsewhere texts are.
             .withColumn("_place", F.when(F.col("_parts") > 1, F.col("_row")).otherwise(F.col("_key"))))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("_range", "_part").agg(F.sum("size").alias("_size"))
              .select("_range", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_range", "_part")
    middle = (F.col("_start") + F.sum("size").over(within.orderBy("_place"))
              - F.sum("size").over(Window.partitionBy("_range", "_part", "_place")) / 2)
    placed = (dealt.join(F.broadcast(starts), ["_range", "_part"])
              .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")))
    counts = placed.groupBy("shard", "_range", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_range", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("_range", "_part", "shard").orderBy("_place", "_row"))
    return (placed.withColumn("_number", number).join(F.broadcast(offsets), ["shard", "_range", "_part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_number") - 1).alias("slot")))
