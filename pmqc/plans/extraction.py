"""Extraction jobs: from raw readings to usable observations and the wide
station-hour series, plus the catalog and the carbon method choice."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.catalog import catalog_frame
from pmqc.functions.expressions import ntz_literal, round_half_even
from pmqc.operators import series as ops
from pmqc.plans import common
from pmqc.plans.common import KEPT_SQL, SERIES_SQL

CATALOG_IDS_SQL = ", ".join(str(p) for p in catalog.CATALOG_IDS)
YEAR_START, YEAR_END = datetime(2023, 1, 1), datetime(2024, 1, 1)


def species_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47 catalog parameters with family, column, method priority and the
    name stored in the parameter table."""
    names = common.table(spark, data_dir, "parameter_info")
    cat = catalog_frame(spark)
    return F.broadcast(cat).join(names, "parameterid", "left").select(
        "parameterid", "family", "column_name", "priority", "name"
    )


def valid_observations(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Usable catalog readings of listed stations: QC code 0, value >= 0,
    exactly on the hour, inside [start, end), by default 2023; repeats kept."""
    return ops.valid_observations(common.readings(spark, data_dir), common.station_list(spark, data_dir), start, end)


VALID_OBSERVATIONS_SQL = f"WITH {KEPT_SQL} SELECT stationcode, time, parameterid, value FROM kept WHERE parameterid IN ({CATALOG_IDS_SQL}) AND year(time) = 2023"


def instrument_max(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """One value per (station, hour, parameter): the maximum over instruments."""
    return ops.instrument_max(valid_observations(spark, data_dir, start, end))


INSTRUMENT_MAX_SQL = f"""WITH {KEPT_SQL}
SELECT stationcode, time, parameterid, max(value) AS value, count(*) AS n_readings
FROM kept WHERE parameterid IN ({CATALOG_IDS_SQL}) AND year(time) = 2023 GROUP BY stationcode, time, parameterid"""


def carbon_method_station_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """OC and EC per station-hour from the best method reporting at that station."""
    return ops.carbon_by_method(common.kept(spark, data_dir), scope="station")


def carbon_method_hour_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """OC and EC with one method per hour for the whole network."""
    return ops.carbon_by_method(common.kept(spark, data_dir), scope="hour")


def _carbon_sql(scope: str) -> str:
    ids = sorted(catalog.CARBON)
    maxes = ", ".join(f"max(value) FILTER (WHERE parameterid = {p}) AS m{p}" for p in ids)
    pres = ", ".join(f"bool_or(parameterid = {p}) AS h{p}" for p in ids)

    def pick(methods, hour):
        value = "CASE " + " ".join(
            f"WHEN {('h' if hour else 'm')}{p}{'' if hour else ' > 0'} THEN {'CASE WHEN m%d > 0 THEN m%d END' % (p, p) if hour else 'm%d' % p}"
            for p in methods
        ) + " END"
        name = "CASE " + " ".join(
            f"WHEN {('h' if hour else 'm')}{p}{'' if hour else ' > 0'} THEN '{catalog.CARBON[p][1]}'" for p in methods
        ) + " END"
        return value, name

    oc, ocn = pick(catalog.OC_METHODS, scope == "hour")
    ec, ecn = pick(catalog.EC_METHODS, scope == "hour")
    hour_join = f", (SELECT time AS htime, {pres} FROM carbon GROUP BY time) h" if scope == "hour" else ""
    where = "WHERE h.htime = g.time" if scope == "hour" else ""
    return f"""WITH {KEPT_SQL},
carbon AS (SELECT * FROM kept WHERE parameterid IN ({', '.join(map(str, ids))})),
g AS (SELECT stationcode, time, {maxes} FROM carbon GROUP BY stationcode, time)
SELECT stationcode, time, {oc} AS oc, {ocn} AS oc_method, {ec} AS ec, {ecn} AS ec_method
FROM g{hour_join} {where}"""


CARBON_METHOD_STATION_SCOPE_SQL = _carbon_sql("station")
CARBON_METHOD_HOUR_SCOPE_SQL = _carbon_sql("hour")


def carbon_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, month (yyyyMM) and quantity (oc or ec): the hours each
    measurement method supplied the value under the station-scope choice.
    A station switching instruments shows up as one method's hours giving
    way to another's."""
    c = carbon_method_station_scope(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("oc").alias("quantity"), F.col("oc_method").alias("method")),
        F.struct(F.lit("ec").alias("quantity"), F.col("ec_method").alias("method")),
    )
    long = c.select("stationcode", F.date_format("time", "yyyyMM").alias("month"), F.inline(pairs))
    return (long.where(F.col("method").isNotNull())
            .groupBy("stationcode", "month", "quantity", "method").agg(F.count(F.lit(1)).alias("hours")))


CARBON_METHOD_USAGE_SQL = f"""WITH cm AS ({CARBON_METHOD_STATION_SCOPE_SQL}),
l AS (SELECT stationcode, time, 'oc' AS quantity, oc_method AS method FROM cm
      UNION ALL SELECT stationcode, time, 'ec', ec_method FROM cm)
SELECT stationcode, strftime(time, '%Y%m') AS month, quantity, method, count(*) AS hours
FROM l WHERE method IS NOT NULL GROUP BY ALL"""


def carbon_method_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours where the OC or EC method chosen at a station (station
    scope) differs from the one chosen at the station's previous hour with
    a value: (stationcode, quantity, time, prev_time, prev_method, method).
    Dates instrument changes to the hour. The window runs per (station,
    quantity), whose rows are bounded by the hours of the period."""
    c = carbon_method_station_scope(spark, data_dir)
    pairs = F.array(
        F.struct(F.lit("oc").alias("quantity"), F.col("oc_method").alias("method")),
        F.struct(F.lit("ec").alias("quantity"), F.col("ec_method").alias("method")),
    )
    long = c.select("stationcode", "time", F.inline(pairs)).where(F.col("method").isNotNull())
    w = Window.partitionBy("stationcode", "quantity").orderBy("time")
    long = long.withColumns({"prev_method": F.lag("method").over(w), "prev_time": F.lag("time").over(w)})
    return long.where(F.col("prev_method") != F.col("method")).select(
        "stationcode", "quantity", "time", "prev_time", "prev_method", "method")


CARBON_METHOD_SWITCHES_SQL = f"""WITH cm AS ({CARBON_METHOD_STATION_SCOPE_SQL}),
l AS (SELECT stationcode, time, 'oc' AS quantity, oc_method AS method FROM cm WHERE oc_method IS NOT NULL
      UNION ALL SELECT stationcode, time, 'ec', ec_method FROM cm WHERE ec_method IS NOT NULL),
w AS (SELECT *, lag(method) OVER (PARTITION BY stationcode, quantity ORDER BY time) AS prev_method,
        lag(time) OVER (PARTITION BY stationcode, quantity ORDER BY time) AS prev_time FROM l)
SELECT stationcode, quantity, time, prev_time, prev_method, method FROM w WHERE prev_method <> method"""


def station_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide station-hour series: one row per listed station and hour with
    a kept reading, one column per species (elements in ng/m3)."""
    return common.series(spark, data_dir)


STATION_HOUR_SERIES_SQL = SERIES_SQL + f"\nSELECT stationcode, time, {', '.join(catalog.SPECIES_COLUMNS)} FROM s"


SPECIES_CATALOG_SQL = "WITH cat(parameterid, family, column_name, priority) AS (VALUES " + ", ".join(
    f"({p}, '{catalog.family_of(p)}', '{catalog.column_of(p)}', {catalog.priority_of(p) or 'NULL'})"
    for p in catalog.CATALOG_IDS
) + ") SELECT cat.parameterid, family, column_name, CAST(priority AS INTEGER) AS priority, name " \
    "FROM cat LEFT JOIN parameter_info p ON p.parameterid = cat.parameterid"


SNAPSHOT_START = "2023-01-01 00:00:00"
SNAPSHOT_END = "2024-01-01 00:00:00"


def snapshot_rows(readings: DataFrame, stations: DataFrame, start, end) -> DataFrame:
    """Every listed station at every hour of [start, end) with coordinates
    (3 decimals, half to even) and the species of that hour, NULL when
    absent. The station-hour grid is generated per station row (a sequence
    explode, not a join); the species come from one aggregation and a
    left join on (stationcode, time)."""
    kept = ops.kept_readings(readings, stations, start, end)
    wide = ops.wide_species(kept)
    lo = ntz_literal(start)
    hi = ntz_literal(end) - F.expr("INTERVAL 1 HOUR")
    grid = stations.where(F.col("stationcode").isNotNull()).select(
        "stationcode",
        round_half_even("longitude", 3).alias("longitude"),
        round_half_even("latitude", 3).alias("latitude"),
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("time"),
    )
    return grid.join(wide, ["stationcode", "time"], "left").select(
        "stationcode", "time", "longitude", "latitude", *catalog.SPECIES_COLUMNS
    )


def hourly_snapshots(spark: SparkSession, data_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """The network's hourly snapshot for [start, end) (default all of 2023),
    written as one headed CSV folder per hour (NULL as -999.0; rerunning a
    period replaces only its hours' folders). Returns the snapshot rows
    (NULL kept); ``pmqc.sources.writers.read_hourly_snapshots`` reads the
    folders back."""
    from pmqc.session import shared_output_dir
    from pmqc.sources import writers

    start = start or datetime.fromisoformat(SNAPSHOT_START)
    end = end or datetime.fromisoformat(SNAPSHOT_END)
    rows = snapshot_rows(common.readings(spark, data_dir), common.station_list(spark, data_dir), start, end)
    out_dir = out_dir or shared_output_dir(spark, "hourly-snapshots")
    writers.write_hourly_snapshots(rows, out_dir)
    return rows


HOURLY_SNAPSHOTS_SQL = SERIES_SQL.replace("WITH ", "WITH hours AS (SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR)) AS time),\n", 1) + f"""
SELECT l.stationcode, h.time, round_even(l.longitude * 1000, 0) / 1000 AS longitude, round_even(l.latitude * 1000, 0) / 1000 AS latitude,
  {', '.join('s.' + c for c in catalog.SPECIES_COLUMNS)}
FROM station_list l CROSS JOIN hours h LEFT JOIN s ON s.stationcode = l.stationcode AND s.time = h.time"""
