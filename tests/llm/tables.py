"""Small helpers for the tests of the corpus operators."""

import os
import tempfile

import duckdb


def rows_by_sql(data_dir, sql):
    con = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def write_tables(**tables):
    """Write tables into a new folder, which a job can take as its input."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder
