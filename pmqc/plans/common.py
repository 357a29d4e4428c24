"""Inputs shared by the jobs, and the same definitions as SQL.

Every job takes ``(spark, data_dir)``: the folder holding the network's
tables. ``series`` builds the wide station-hour series S that almost every
QC job starts from. The ``*_SQL`` text restates the definitions in plain SQL
(DuckDB dialect, tables as views under their own names); the test suite runs
it beside the Spark jobs as an independent statement of what they compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pmqc import catalog
from pmqc.operators import series as ops
from pmqc.sources import series_table
from pmqc.sources.tables import read_readings, read_station_list, read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir)


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_station_list(spark, data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def kept(spark: SparkSession, data_dir: str, start=None, end=None, parameter_ids=None) -> DataFrame:
    return ops.kept_readings(readings(spark, data_dir), station_list(spark, data_dir), start, end, parameter_ids)


def series(spark: SparkSession, data_dir: str, species=None, micrograms: bool = False, start=None,
           end=None) -> DataFrame:
    """S: one row per (stationcode, time) with the chosen species columns.

    ``micrograms`` converts the element columns to ug/m3. Where the session names a
    kept series table (see ``pmqc.sources.series_table``), S is read from it.
    """
    stored = spark.conf.get(series_table.SETTING, None)
    if stored:
        s = series_table.read_series_table(spark, stored, species, start, end)
    else:
        s = ops.wide_species(kept(spark, data_dir, start, end), species)
    return ops.to_micrograms(s) if micrograms else s


# ---------------------------------------------------------------------------
# The same definitions in SQL.


def _pos(expr: str) -> str:
    return f"CASE WHEN {expr} > 0 THEN {expr} END"


KEPT_SQL = """
kept AS (
  SELECT TRY_CAST(trim(r.stationcode) AS BIGINT) AS stationcode, r.lst AS time, r.parameterid, r.value
  FROM readings r
  WHERE r.qccode = 0 AND r.value >= 0 AND date_trunc('hour', r.lst) = r.lst
    AND regexp_full_match(trim(r.stationcode), '[0-9]+')
    AND TRY_CAST(trim(r.stationcode) AS BIGINT) IN (SELECT stationcode FROM station_list)
)"""


def _series_cte(micrograms: bool) -> str:
    ids = catalog.CATALOG_IDS
    maxes = ",\n    ".join(f"max(value) FILTER (WHERE parameterid = {pid}) AS m{pid}" for pid in ids)
    cols = []
    for c in catalog.SPECIES_COLUMNS:
        if c == "oc":
            cols.append("coalesce(" + ", ".join(_pos(f"m{p}") for p in catalog.OC_METHODS) + ") AS oc")
        elif c == "ec":
            cols.append("coalesce(" + ", ".join(_pos(f"m{p}") for p in catalog.EC_METHODS) + ") AS ec")
        else:
            pid = next(p for p, name in catalog.SINGLE_ID_COLUMNS.items() if name == c)
            e = _pos(f"m{pid}")
            if micrograms and c.startswith("el_"):
                e = f"({e}) / 1000.0"
            cols.append(f"{e} AS {c}")
    select = ",\n    ".join(cols)
    return f"""{KEPT_SQL},
series_max AS (
  SELECT stationcode, time,
    {maxes}
  FROM kept GROUP BY stationcode, time
),
s AS (
  SELECT stationcode, time,
    {select}
  FROM series_max
)"""


# "WITH" clause defining ``kept`` (usable readings) and ``s`` (the wide
# series, elements in ng/m3).
SERIES_SQL = "WITH " + _series_cte(False)
# The same with elements in ug/m3.
SERIES_UG_SQL = "WITH " + _series_cte(True)
