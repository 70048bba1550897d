"""Model and dictionary stores: whole versions, replacement, no doubled rows."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from compare import tables_dir
from foldline.operators.profiling import distinct_estimate
from foldline.sources.dictionary_store import DictionaryStore
from foldline.sources.model_store import ModelStore
from foldline.sources.tables import read_table


def test_dictionary_store_replaces_whole(spark, scratch):
    store = DictionaryStore(spark, os.path.join(scratch, "dicts"))
    first = spark.createDataFrame([("pd_district", "A", 1), ("pd_district", "B", 2)], "feature string, value string, code int")
    second = spark.createDataFrame([("pd_district", "C", 1)], "feature string, value string, code int")
    store.save(first)
    store.save(first)
    assert sorted(tuple(r) for r in store.load().collect()) == [("pd_district", "A", 1), ("pd_district", "B", 2)]
    store.save(second)
    assert [tuple(r) for r in store.load("pd_district").collect()] == [("C", 1)]


def test_model_store_versions_and_replacement(spark, scratch):
    store = ModelStore(spark, os.path.join(scratch, "models"))
    store.write_params(0, "bernoulli_nb", "reduced", [("a", 1, [1, 0], None, None)], 1)
    store.write_params(1, "bernoulli_nb", "reduced", [("a", 3, [2, 1], None, None)], 3)
    latest = store.latest("bernoulli_nb", "reduced").collect()
    assert [(r.version, r.n) for r in latest] == [(1, 3)]
    store.write_params(1, "bernoulli_nb", "reduced", [("a", 5, [4, 1], None, None)], 5)
    latest = store.latest("bernoulli_nb", "reduced").collect()
    assert [(r.version, r.n) for r in latest] == [(1, 5)]
    assert store.stored().count() == 2
    assert store.versions("bernoulli_nb", "reduced") == {0, 1}


def test_model_save_twice_does_not_add_rows(spark, scratch):
    tables = tables_dir("sf0.001")
    store = ModelStore(spark, os.path.join(scratch, "saved"))
    source = read_table(spark, tables, "model_store")
    first = {tuple(r) for r in store.write(source).collect()}
    again = {tuple(r) for r in store.write(source).collect()}
    assert first == again
    assert store.stored().count() == source.count()
    latest = store.latest().groupBy("model", "feature_set").agg(F.max("version").alias("v")).collect()
    assert {(r.model, r.feature_set) for r in latest} == {
        (m, f) for m, f in duckdb.sql(f"SELECT DISTINCT model, feature_set FROM '{tables}/model_store.parquet'").fetchall()}


def test_distinct_estimate_within_bound(spark):
    tables = tables_dir("sf0.01")
    exact = dict(duckdb.sql(f"SELECT batch_id, count(DISTINCT address) FROM '{tables}/incident_reports.parquet' "
                            f"WHERE address IS NOT NULL GROUP BY ALL").fetchall())
    exact[None] = duckdb.sql(f"SELECT count(DISTINCT address) FROM '{tables}/incident_reports.parquet'").fetchall()[0][0]
    rows = distinct_estimate(read_table(spark, tables, "incident_reports"), "address").collect()
    assert {r.batch_id for r in rows} == set(exact)
    within = sum(abs(r.distinct_estimate - exact[r.batch_id]) <= 0.05 * exact[r.batch_id] for r in rows)
    assert within >= 0.95 * len(rows)
    assert all(r.distinct_estimate <= r.rows for r in rows)
