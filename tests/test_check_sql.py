"""Each query with check SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from martlens import jobs
from martlens.plans.oracle import ORACLE_SQL

from .compare import duckdb_result, mismatches, rows_of


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_check_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, root)
    cols = result.columns
    ref = duckdb_result(root, ORACLE_SQL[name])
    assert set(cols) <= set(ref.columns)
    bad = mismatches(rows_of(result.toPandas(), cols), rows_of(ref, cols))
    assert not bad, bad[:3]
