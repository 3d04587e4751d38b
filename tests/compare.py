"""Order-free comparison of Spark results with DuckDB results."""

import datetime
import math

import duckdb
import numpy as np

TABLES = ["readings", "reading_lines", "sensor_messages", "text_lines", "temp_store"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm_value(v):
    if v is None:
        return "<null>"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(norm_value(x) for x in v) + "]"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return "0"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{v:.9g}"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def rows_of(arrow_table):
    d = arrow_table.to_pydict()
    cols = arrow_table.column_names
    n = arrow_table.num_rows
    return sorted(tuple(norm_value(d[c][i]) for c in cols) for i in range(n))


def assert_same(spark_df, con, sql):
    got = spark_df.toArrow()
    want = con.sql(sql).to_arrow_table()
    assert got.column_names == want.column_names
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
    assert not diff, diff
