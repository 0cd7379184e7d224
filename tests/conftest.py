import json
import math
import os

import duckdb
import pandas as pd
import pytest

from logscope.session import build_session
from logscope.sources.access_records import REQUEST_FIELDS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, f)}'")
    return con


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) + 0.0 if digits is not None else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(a, b, rel=1e-9) -> bool:
    """Multiset equality of row tuples, doubles compared with a relative tolerance
    (rows are aligned by sorting on values rounded to 4 decimals)."""
    def key(r):
        return repr(tuple(_norm(x, 4) for x in r))
    ka = [tuple(_norm(x) for x in r) for r in sorted(a, key=key)]
    kb = [tuple(_norm(x) for x in r) for r in sorted(b, key=key)]
    if len(ka) != len(kb):
        return False
    for ra, rb in zip(ka, kb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def parsed(lines):
    """Records of the valid lines among (path, line_no, value), as the JSON module reads them."""
    found = []
    for number, (path, line_no, value) in enumerate(lines):
        try:
            record = json.loads(value[value.index("{"):], parse_int=str, parse_float=str, parse_constant=str)
        except ValueError:
            continue
        if record:
            text = {f: record.get(f) for f in REQUEST_FIELDS}
            text |= {f: json.dumps(v) for f, v in text.items() if v is not None and not isinstance(v, str)}
            found.append({"log_id": number, "site": path, "log_date": None, **text})
    return pd.DataFrame(found).astype({f: "string" for f in REQUEST_FIELDS})
