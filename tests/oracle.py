"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

The Spark result is written to Parquet and compared inside DuckDB as multisets (EXCEPT ALL both ways),
so large results are checked without pulling rows into Python.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _comparable(col: str, kind: str) -> str:
    kind = kind.upper()
    if kind.startswith("TIMESTAMP"):
        return f"CAST(CAST({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS {col}"
    if kind in ("DOUBLE", "FLOAT", "REAL") or kind.startswith("DECIMAL"):
        return f"round(CAST({col} AS DOUBLE), 6) AS {col}"
    return f"{col}"


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, scratch: str | None = None):
    """Fail unless the Spark result and the SQL result hold the same rows, duplicates included."""
    folder = scratch or tempfile.mkdtemp(prefix="oracle-")
    out = os.path.join(folder, "got")
    spark_df.write.mode("errorifexists").parquet(out)
    expected = con.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    exp_desc = con.execute("DESCRIBE expected").fetchall()
    exp_cols = [r[0] for r in exp_desc]
    assert got_cols == exp_cols, (got_cols, exp_cols)
    kinds = {r[0]: r[1] for r in exp_desc}
    proj = ", ".join(_comparable(c, kinds[c]) for c in exp_cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    missing = con.execute(f"SELECT {proj} FROM expected EXCEPT ALL SELECT {proj} FROM got").fetchmany(5)
    extra = con.execute(f"SELECT {proj} FROM got EXCEPT ALL SELECT {proj} FROM expected").fetchmany(5)
    assert not missing and not extra and n_got == n_exp, (
        f"{n_got} rows, expected {n_exp}; missing {missing}; unexpected {extra}")
    return n_got
