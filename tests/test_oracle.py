"""Every query with reference SQL matches DuckDB on the same tables."""

import pytest

from logscope.plans import detection, features, logs, merge, traffic

from .conftest import duck, same_rows, tables

CASES = [(mod, name) for mod in (features, traffic, detection, logs, merge)
         for name in dir(mod) if name.endswith("_SQL")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,const", CASES, ids=[c for _, c in CASES])
def test_query_matches_reference_sql(spark, scale, mod, const):
    d = tables(scale)
    query = getattr(mod, const[:-4].lower())
    got = [tuple(r) for r in query(spark, d).collect()]
    want = duck(d).sql(getattr(mod, const)).fetchall()
    assert same_rows(got, want, rel=1e-6)
