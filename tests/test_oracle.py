"""Every exact job equals its DuckDB statement on the smallest tables and on the odd copy."""

from __future__ import annotations

import pytest

from oracle import compare, tables_dir
from oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, folder):
    job, sql = CASES[name]
    path = tables_dir(folder)
    ok, detail = compare(job(spark, path), path, sql)
    assert ok, detail
