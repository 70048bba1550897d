"""Jobs that train models from the labelled history, the feed or the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators import encoding, evaluation, features
from foldline.operators.common import collect_bounded
from foldline.operators.kmeans import Centres, kmeans_step, seed_centres
from foldline.operators.linear import PA, SGD, LinearParams, linear_pass
from foldline.operators.models import predictions_long
from foldline.operators.naive_bayes import NaiveBayesScorer, nb_train
from foldline.operators.profiling import variance_selection
from foldline.operators.training import BatchTable, scratch, train_kmeans, train_linear_batches
from foldline.runtime import run_dir
from foldline.schemas import FULL_FEATURES, REDUCED_FEATURES
from foldline.sources import feed
from foldline.sources.model_store import ModelStore, complete_versions, latest_complete
from foldline.sources.tables import read_table

# Columns of a history row, the visit order of sequential passes over it.
RECORD_ORDER = ["dates", "category", "descript", "day_of_week", "pd_district", "resolution",
                "address", "x", "y"]
# Columns of a feed record: its place in the delivery.
FEED_ORDER = ["batch_id", "line_no", "pos"]
# Shards of every batch for SGD and PA. The model depends on it, so it never follows the data.
DEFAULT_SHARDS = 8


def class_labels(dictionaries: DataFrame) -> DataFrame:
    return encoding.feature_dictionary(dictionaries, "category").select(F.col("value").alias("label"))


def _labels_list(dictionaries: DataFrame) -> list[str]:
    return [r[0] for r in collect_bounded(class_labels(dictionaries), 100_000, "class list")]


def feed_training_rows(spark: SparkSession, tables_dir: str, feature_set: str,
                       require_label: bool = True) -> DataFrame:
    """Valid, usable labelled feed records (each delivered line once) with features."""
    lines = feed.dedupe_lines(read_table(spark, tables_dir, "train_feed"))
    bound = feed.bind_labelled(feed.decode_feed(lines))
    return features.usable_records(bound, read_table(spark, tables_dir, "code_book"), feature_set,
                                   require_label=require_label)


def _stored(spark, tables_dir, model, feature_set):
    store = read_table(spark, tables_dir, "model_store")
    commits = read_table(spark, tables_dir, "model_commits")
    latest = latest_complete(store, commits).where(
        (F.col("model") == model) & (F.col("feature_set") == feature_set))
    rows = collect_bounded(latest, 1_000_000, "stored model")
    version = rows[0]["version"] if rows else -1
    seen = 0
    if rows:
        c = complete_versions(store, commits).where(
            (F.col("model") == model) & (F.col("feature_set") == feature_set)
            & (F.col("version") == version)).collect()
        seen = int(c[0]["rows_seen"] or 0) if c else 0
    return rows, version, seen


def nb_resume_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the history batches after the stored naive Bayes version to its counts and
    store the result as the next version."""
    book = read_table(spark, tables_dir, "code_book")
    rows, version, seen = _stored(spark, tables_dir, "bernoulli_nb", "reduced")
    start = spark.createDataFrame(rows, read_table(spark, tables_dir, "model_store").schema) if rows else None
    usable = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, "reduced")
    new_rows = usable.where(F.col("batch_id") > version)
    model = nb_train(new_rows, REDUCED_FEATURES, class_labels(book), start).persist()
    try:
        stats = new_rows.agg(F.max("batch_id"), F.count(F.lit(1))).collect()[0]
        next_version = int(stats[0]) if stats[0] is not None else version
        params = [(r["label"], int(r["n"]), list(r["positives"]), None, None) for r in model.collect()]
        store = ModelStore(spark, run_dir(spark, "nb_resume_from_store"))
        store.write_params(next_version, "bernoulli_nb", "reduced", params, seen + int(stats[1]))
    finally:
        model.unpersist()
    return store.latest("bernoulli_nb", "reduced").select("label", "n", "positives")


def _resume_one_batch(spark: SparkSession, tables_dir: str, learner: str) -> DataFrame:
    book = read_table(spark, tables_dir, "code_book")
    rows, version, seen = _stored(spark, tables_dir, learner, "reduced")
    start = LinearParams.from_rows(rows, _labels_list(book), len(REDUCED_FEATURES), seen)
    usable = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, "reduced")
    batch = usable.where(F.col("batch_id") == version + 1)
    out = linear_pass(batch, REDUCED_FEATURES, {learner: start}, 1, RECORD_ORDER)[learner]
    return spark.createDataFrame(out.rows(), "label string, weights array<double>, intercept double")


def sgd_resume_one_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sequential SGD pass over the batch after the latest stored SGD model."""
    return _resume_one_batch(spark, tables_dir, SGD)


def pa_resume_one_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sequential passive-aggressive pass over the batch after the latest stored model."""
    return _resume_one_batch(spark, tables_dir, PA)


def kmeans_resume_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue the stored k-means centres with the later history batches, in order."""
    book = read_table(spark, tables_dir, "code_book")
    rows, version, _ = _stored(spark, tables_dir, "kmeans", "full")
    centres = Centres.from_model_rows(rows)
    usable = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, "full",
                                     require_label=False)
    rows = usable.where(F.col("batch_id") > version).select("batch_id", *FULL_FEATURES)
    centres = train_kmeans(spark, rows, FULL_FEATURES, centres,
                           scratch(run_dir(spark, "kmeans_resume_from_store"), "rows"))
    return spark.createDataFrame(centres.rows(), "cluster int, n long, centre array<double>")


def _nb_holdout(rows: DataFrame, feature_cols: list[str], classes: DataFrame, split: int) -> DataFrame:
    """Predictions on batches >= split of naive Bayes trained on batches < split."""
    model = nb_train(rows.where(F.col("batch_id") < split), feature_cols, classes)
    scorer = NaiveBayesScorer(collect_bounded(model, 100_000, "naive Bayes model"))
    test = rows.where(F.col("batch_id") >= split)
    return test.select("batch_id", "label", scorer.predict(feature_cols).alias("prediction"))


def nb_train_then_evaluate(spark: SparkSession, tables_dir: str, split: int = 48) -> DataFrame:
    """Naive Bayes trained on the batches before ``split`` and its accuracy on each later batch."""
    book = read_table(spark, tables_dir, "code_book")
    rows = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, "reduced")
    preds = _nb_holdout(rows, REDUCED_FEATURES, class_labels(book), split)
    acc = evaluation.batch_accuracy(preds, ["batch_id"])
    return evaluation.with_mean(acc, "accuracy", [], "mean_accuracy") \
        .select("batch_id", "n", "n_correct", "accuracy", "mean_accuracy")


def variance_pruned_accuracy(spark: SparkSession, tables_dir: str, split: int = 48,
                             low: float = 1.0, high: float = 100.0) -> DataFrame:
    """Held-out naive Bayes accuracy on all full features and on those kept by variance pruning."""
    book = read_table(spark, tables_dir, "code_book")
    rows = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, "full").select(
        "batch_id", "label", *FULL_FEATURES).persist()
    try:
        selection = variance_selection(rows.where(F.col("batch_id") < split), FULL_FEATURES, low, high)
        kept = [r["feature"] for r in sorted(selection.collect(), key=lambda r: r["position"]) if r["kept"]]
        out = []
        for name, cols in [("full", FULL_FEATURES), ("pruned", kept)]:
            preds = _nb_holdout(rows, cols, class_labels(book), split)
            stats = preds.agg(F.count(F.lit(1)).alias("n"),
                              F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("c")).collect()[0]
            n, c = int(stats["n"]), int(stats["c"])
            out.append((name, list(cols), n, c, c / n if n else None))
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        out, "feature_set string, features array<string>, n long, n_correct long, accuracy double")


def feature_set_report(spark: SparkSession, tables_dir: str, split: int = 48,
                       shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Held-out accuracy of the three learners on the full and the reduced features."""
    book = read_table(spark, tables_dir, "code_book")
    labels = _labels_list(book)
    base = run_dir(spark, "feature_set_report")
    results = []
    for feature_set, cols in [("reduced", REDUCED_FEATURES), ("full", FULL_FEATURES)]:
        rows = features.usable_records(read_table(spark, tables_dir, "incident_reports"), book, feature_set)
        table = BatchTable(spark, rows.select("batch_id", "label", *cols, *[c for c in RECORD_ORDER
                                                                          if c not in cols]),
                           scratch(base, feature_set), shards, RECORD_ORDER)
        train_ids = [b for b in table.batch_ids() if b < split]
        starts = {SGD: LinearParams.zeros(labels, len(cols)), PA: LinearParams.zeros(labels, len(cols))}
        linear = train_linear_batches(table, train_ids, cols, starts, table.shards, RECORD_ORDER)
        nb = nb_train(table.where(F.col("batch_id") < split), cols, class_labels(book))
        scorers = {"bernoulli_nb": NaiveBayesScorer(collect_bounded(nb, 100_000, "naive Bayes model")),
                   SGD: linear[SGD], PA: linear[PA]}
        test = table.where(F.col("batch_id") >= split)
        preds = predictions_long(test, scorers, cols, ["label"])
        acc = evaluation.batch_accuracy(preds, ["model"])
        results.append(acc.select(F.lit(feature_set).alias("feature_set"), "model", "n", "n_correct",
                                  "accuracy"))
    return results[0].unionByName(results[1])


def kmeans_seed_first_batch(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Initial k centres from the first feed batch with at least k distinct full-feature rows."""
    rows = feed_training_rows(spark, tables_dir, "full", require_label=False).select("batch_id", *FULL_FEATURES)
    distinct = (rows.dropDuplicates(FULL_FEATURES + ["batch_id"]).groupBy("batch_id").count()
                .where(F.col("count") >= k).agg(F.min("batch_id")).collect()[0][0])
    if distinct is None:
        return spark.createDataFrame([], "cluster int, n long, centre array<double>")
    centres = seed_centres(rows.where(F.col("batch_id") == distinct), FULL_FEATURES, k)
    return spark.createDataFrame(centres.rows(), "cluster int, n long, centre array<double>")


def seeded_kmeans_purity(spark: SparkSession, tables_dir: str, split: int = 48) -> DataFrame:
    """Purity of held-out feed batches under k-means centres trained from two sets of seeds.

    Both sets are trained on the batches below ``split``: one starts from seeds chosen in the
    first batch, the other from the stored ones.
    """
    path = scratch(run_dir(spark, "seeded_kmeans_purity"), "rows")
    book = read_table(spark, tables_dir, "code_book")
    feed_training_rows(spark, tables_dir, "full", require_label=False).select(
        "batch_id", F.col("category").alias("label"), *FULL_FEATURES).write.parquet(path)
    rows = spark.read.parquet(path)
    stored = read_table(spark, tables_dir, "model_store").where(
        "model = 'kmeans' and feature_set = 'full' and version = 0")
    first = kmeans_seed_first_batch(spark, tables_dir).collect()
    starts = {"seeded": Centres([r["cluster"] for r in first], [r["centre"] for r in first], [0] * len(first)),
              "stored": Centres.from_model(stored, use_counts=False)}
    training = rows.where(F.col("batch_id") < split).persist()
    ids = sorted(r[0] for r in training.select("batch_id").distinct().collect())
    held_out = rows.where(F.col("batch_id") >= split).join(F.broadcast(class_labels(book)), "label", "left_semi")
    out = None
    for name, centres in starts.items():
        for b in ids if centres.clusters else []:
            centres = kmeans_step(training.where(F.col("batch_id") == b), FULL_FEATURES, centres)
        cluster = centres.assign(FULL_FEATURES) if centres.clusters else F.lit(0)
        found = evaluation.with_mean(
            evaluation.purity(held_out.select("batch_id", "label", cluster.alias("cluster")), ["batch_id"]),
            "purity", [], f"mean_{name}").withColumnRenamed("purity", f"{name}_purity")
        out = found if out is None else out.join(found.drop("n"), "batch_id")
    training.unpersist()
    seeds = F.array(*[F.array(*map(F.lit, r["centre"])) for r in first]).cast("array<array<double>>")
    return out.select("batch_id", "n", "seeded_purity", "stored_purity", "mean_seeded", "mean_stored", seeds.alias("seeds"))


def sgd_sharded_train(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS,
                      feature_set: str = "reduced") -> DataFrame:
    """SGD over all feed batches in order; each batch is split into ``shards`` shards
    trained in parallel and averaged by shard size."""
    book = read_table(spark, tables_dir, "code_book")
    cols = REDUCED_FEATURES if feature_set == "reduced" else FULL_FEATURES
    rows = feed_training_rows(spark, tables_dir, feature_set).select("batch_id", "line_no", "pos",
                                                                     "label", *cols)
    table = BatchTable(spark, rows, scratch(run_dir(spark, "sgd_sharded_train"), "rows"), shards, FEED_ORDER)
    start = {SGD: LinearParams.zeros(_labels_list(book), len(cols))}
    out = train_linear_batches(table, table.batch_ids(), cols, start, shards, FEED_ORDER)[SGD]
    return spark.createDataFrame(out.rows(), "label string, weights array<double>, intercept double")


