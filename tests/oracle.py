"""Order-insensitive comparison of a Spark result with a DuckDB statement."""
import datetime as dt
import math

import duckdb

TABLES = ["feed_records", "feed_lines", "api_pages", "step_configs", "declared_schemas"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], _sorted(cur.fetchall())


def assert_same(df, tables_dir, sql):
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    got = _sorted(tuple(r) for r in df.collect())
    assert len(got) == len(expected)
    assert got == expected
