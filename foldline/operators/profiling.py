"""Profiles of the history: class balance, hot values, cardinality and variances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_counts(reports: DataFrame) -> DataFrame:
    """(batch_id, category, rows, share) over rows with a category."""
    counts = (reports.where(F.col("category").isNotNull())
              .groupBy("batch_id", "category").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("batch_id"))
    return counts.withColumn("share", F.col("rows") / total)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values, ties by byte order, with their share.

    The count is a hash aggregation with map-side partial counts, so a hot
    value (a tenth of all rows) is reduced to one row per task before the
    shuffle; the top-k is a bounded take-ordered, never a global sort.
    """
    vals = df.where(F.col(column).isNotNull())
    counts = vals.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = vals.count()
    order = [F.col("rows").desc(), F.col(column).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", column, "rows", (F.col("rows") / F.lit(total)).alias("share"))


def distinct_estimate(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Per batch and overall (batch_id NULL): non-null rows and an estimate of the
    distinct values (HyperLogLog++, relative error ``rsd``), capped at rows."""
    vals = df.where(F.col(column).isNotNull())
    per = vals.rollup("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.approx_count_distinct(column, rsd).alias("_est"),
                                      F.grouping("batch_id").alias("_total"))
    return per.select(F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("batch_id"))
                      .cast("long").alias("batch_id"),
                      "rows", F.least(F.col("_est"), F.col("rows")).cast("long").alias("distinct_estimate"))


def batch_variance_long(rows: DataFrame, features: list[str]) -> DataFrame:
    """(batch_id, feature, n, variance): sample variance per batch, NULL when n is 1."""
    wide = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"),
                                        *[F.var_samp(F.col(c).cast("double")).alias(c) for c in features])
    stacked = F.stack(F.lit(len(features)), *[x for c in features for x in (F.lit(c), F.col(c))])
    return wide.select("batch_id", "n", stacked.alias("feature", "variance")) \
        .select("batch_id", "feature", "n", "variance")


def batch_variance_wide(rows: DataFrame, features: list[str], prefix: str = "var_") -> DataFrame:
    """(batch_id, n, var_<feature>...) per batch."""
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.var_samp(F.col(c).cast("double")).alias(prefix + c) for c in features])


def variance_selection(rows: DataFrame, features: list[str], low: float, high: float) -> DataFrame:
    """(position, feature, variance, kept) with kept = low < variance <= high."""
    wide = rows.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in features])
    stacked = F.stack(F.lit(len(features)),
                      *[x for i, c in enumerate(features) for x in (F.lit(i + 1), F.lit(c), F.col(c))])
    out = wide.select(stacked.alias("position", "feature", "variance"))
    kept = (F.col("variance") > low) & (F.col("variance") <= high)
    return out.select(F.col("position").cast("int"), "feature", "variance",
                      F.coalesce(kept, F.lit(False)).alias("kept"))


def f_scores(rows: DataFrame, features: list[str], label: str, k: int) -> DataFrame:
    """(feature, f_score, rank, kept): how well each feature tells the labels apart, by one-way analysis of variance.

    Rank 1 has the highest score; ties go by the order of ``features``, and the ``k`` best are kept. A
    feature that is constant within every label scores infinity, one that is constant overall null, and so do
    all if there are fewer than two labels or no more rows than labels. One pass reduces the rows to one per label.
    """
    value = {c: F.col(c).cast("double") for c in features}
    by_label = rows.groupBy(label).agg(F.count("*").alias("n"), *[
        F.struct(F.avg(v).alias("mean"), (F.var_pop(v) * F.count("*")).alias("within"), F.min(v).alias("low"), F.max(v).alias("high")).alias(c)
        for c, v in value.items()])
    long = by_label.select("n", F.posexplode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("s")) for c in features])).alias("position", "f"))
    mean = F.sum(F.col("n") * F.col("f.s.mean")).over(Window.partitionBy("position")) / F.sum("n").over(Window.partitionBy("position"))
    sums = long.withColumn("all", mean).groupBy("position", F.col("f.feature").alias("feature")).agg(
        F.sum("n").alias("n"), F.count("*").alias("g"), F.sum(F.col("n") * F.pow(F.col("f.s.mean") - F.col("all"), 2)).alias("between"),
        F.sum("f.s.within").alias("within"), F.max(F.col("f.s.high") > F.col("f.s.low")).alias("varies"),
        (F.max("f.s.high") > F.min("f.s.low")).alias("differs"))
    score = (F.when((F.col("g") < 2) | (F.col("n") <= F.col("g")) | ~F.col("differs"), None).when(~F.col("varies"), float("inf"))
             .otherwise((F.col("between") / (F.col("g") - 1)) / (F.col("within") / (F.col("n") - F.col("g")))))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("f_score"), "position"))
    return sums.withColumn("f_score", score).select("feature", "f_score", rank.alias("rank")).withColumn(
        "kept", (F.col("rank") <= k) & F.col("f_score").isNotNull())
