"""Spark jobs against the independent DuckDB statements of the same rules."""

import math
import os

import duckdb
import pandas as pd
import pytest

from roadpulse.plans import jobs, service
from roadpulse.plans.history_sql import JOB_SQL

TABLES = ["incidents", "incoming_events", "feedback_log", "similarity_requests", "replan_requests"]

JOBS = {name: getattr(jobs, name, None) or getattr(service, name) for name in JOB_SQL}


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and
                                not isinstance(v, str) else v)
    return out


def same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, (float, int)) and not isinstance(a, bool) and isinstance(b, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def plain(v):
    """Python value with missing values as None."""
    if isinstance(v, tuple):
        return v
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def compare(spark_df: pd.DataFrame, ref: pd.DataFrame, name: str) -> None:
    cols = list(spark_df.columns)
    ref = ref[cols]
    a, b = normalise(spark_df), normalise(ref)

    def key(df):
        return df.astype(str).apply(lambda r: "|".join(r), axis=1)

    a = a.iloc[key(a).argsort(kind="stable")].reset_index(drop=True)
    b = b.iloc[key(b).argsort(kind="stable")].reset_index(drop=True)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)}"
    bad = [(i, c, a.at[i, c], b.at[i, c]) for c in cols for i in range(len(a))
           if not same(plain(a.at[i, c]), plain(b.at[i, c]))]
    assert not bad, f"{name}: {len(bad)} differing cells, first {bad[:3]}"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql_statement(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = JOBS[name](spark, tables_dir).toPandas()
    compare(got, duck(tables_dir, JOB_SQL[name]), name)
