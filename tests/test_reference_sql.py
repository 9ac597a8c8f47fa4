"""Every job with reference SQL returns the same rows as that SQL, on two scales and the odd tables."""

from __future__ import annotations

import os

import pytest

from shoplens.plans import jobs
from shoplens.reference_sql import reference_sql
from tests.compare import same_rows
from tests.conftest import data_root, duck

SQL = reference_sql()
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, base)
    con = duck(base)
    rel = con.execute(SQL[name])
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert got.columns == cols, f"columns differ: {got.columns} vs {cols}"
    ok, why = same_rows(got.collect(), expected)
    assert ok, why
