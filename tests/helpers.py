import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, (int, float)):
            out.append((1, float(v), repr(v) if isinstance(v, int) and abs(v) > 2 ** 52 else ""))
        else:
            out.append((2, 0.0, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql, keys=None, rel=1e-9, abs_tol=1e-9):
    """Spark result and DuckDB reference hold the same rows (order-free)."""
    left = spark_df.toPandas()
    right = con.execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    a = rows_of(left, cols)
    b = rows_of(right, cols)
    assert len(a) == len(b), (len(a), len(b))
    if keys:
        idx = [cols.index(k) for k in keys]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for x, y in zip(a, b):
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), (x, y)


def plan_of(df) -> str:
    """The physical plan that Spark starts with."""
    return df._jdf.queryExecution().executedPlan().toString()
