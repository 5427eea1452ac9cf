"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from stovetop.plans import batch
from stovetop.plans.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import tables_dir

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, folder):
    tables = tables_dir(folder)
    query = getattr(batch, name)
    got = rows_of_spark(query(spark, tables))
    want = rows_of_duck(duck(tables), SQL[name])
    assert got == want, diff(got, want)
