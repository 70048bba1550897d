"""Every job that has DuckDB SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, multiset
from compare import tables_dir
from foldline.plans import dictionary_jobs, feed_jobs, history_jobs, model_jobs, training_jobs
from foldline.plans.oracles import oracle_queries

MODULES = [feed_jobs, history_jobs, dictionary_jobs, model_jobs, training_jobs]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, name):
    tables = tables_dir("sf0.01")
    cols, expected = duckdb_rows(oracle_queries()[name], tables)
    result = _job(name)(spark, tables)
    assert [f.name for f in result.schema.fields] == cols
    got = result.collect()
    assert multiset(got, cols) == multiset(expected)
