"""Every job with a plain-SQL statement of its result returns the same rows.

Runs at the smallest scale and on the table copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

import oracle
from civicload.jobs import core, loads, loads_sql, reference_sql, reports, reports_sql, stores, stores_sql

PAIRS = (
    [(core, reference_sql, n) for n in [
        "ingest_complaints", "current_complaints", "clean_complaints", "dedup_complaints",
        "ingest_demographics", "clean_demographics", "dedup_demographics",
        "dedup_demographics_as_written", "merge_by_state", "merge_by_state_ignore_case"]]
    + [(reports, reports_sql, n.lower()) for n in dir(reports_sql) if n.isupper() and not n.startswith("_")]
    + [(loads, reference_sql, n) for n in ["ingest_complaints", "ingest_demographics", "clean_complaints", "clean_demographics"]]
    + [(loads, loads_sql, n.lower()) for n in dir(loads_sql) if n.isupper() and not n.startswith("_")]
    + [(stores, stores_sql, n.lower()) for n in dir(stores_sql) if n.isupper() and not n.startswith("_")]
)
PAIRS = [p for p in PAIRS if hasattr(p[0], p[2])]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, tables_root):
    d = os.path.join(tables_root, request.param)
    return d, oracle.duck(d)


@pytest.mark.parametrize("module,sql_module,name", PAIRS, ids=[p[2] for p in PAIRS])
def test_job_matches_sql(spark, data, module, sql_module, name):
    d, con = data
    oracle.assert_same(getattr(module, name)(spark, d), con, getattr(sql_module, name.upper()))
