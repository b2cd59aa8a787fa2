"""Every analysis that has a reference statement returns the same rows as it.

Each analysis runs on Spark over a warehouse folder, and its DuckDB statement
runs over the same Parquet files.  Both the clean sample and the odd sample
(NULLs, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import pytest

from acqlens.operators import reference_sql
from acqlens.plans import catalog

from .compare import assert_same_rows
from .conftest import data_dir, duck

NAMES = sorted(
    n for n in dir(catalog) if not n.startswith("_") and callable(getattr(catalog, n)) and reference_sql(n)
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = duck(path)
    res = con.execute(reference_sql(name))
    want = res.fetchall()
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_same_rows(got, want, cols)
