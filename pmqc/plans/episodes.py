"""Heavy-pollution episodes, and stations beside their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc.functions.expressions import ratio
from pmqc.operators.series import station_positions
from pmqc.plans import common
from pmqc.plans.common import SERIES_SQL

SHARES = ["so4", "no3", "nh4", "oc", "ec"]
EARTH_KM = 6371.0


def pollution_episodes(spark: SparkSession, data_dir: str, limit: float = 75.0, gap: int = 6, least: int = 12) -> DataFrame:
    """Runs of hours with PM2.5 above ``limit``, at most ``gap`` hours apart and ``least``
    or more in number: their length, their peak and what the particles were made of.

    All of it happens in one shuffle by station: an hour carries the number of the latest
    episode begun, and belongs to it until its last polluted hour."""
    s = common.series(spark, data_dir, species=["pm25", *SHARES])
    past = Window.partitionBy("stationcode").orderBy("time")
    polluted = F.col("pm25") > limit
    last = F.last(F.when(polluted, F.col("time")), ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, -1))
    begins = polluted & (last.isNull() | (F.col("time") > last + F.make_dt_interval(hours=F.lit(gap))))
    s = s.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("_episode", F.sum("_begins").over(past))
    end = F.max(F.when(polluted, F.col("time"))).over(Window.partitionBy("stationcode", "_episode"))
    inside = s.where("_episode > 0").withColumn("_end", end).where(F.col("time") <= F.col("_end"))
    both = lambda c, of: F.sum(F.when(F.col(c).isNotNull() & F.col("pm25").isNotNull(), F.col(of)))
    peak = F.max(F.when(F.col("pm25").isNotNull(), F.struct("pm25", (-F.unix_micros(F.col("time").cast("timestamp"))).alias("early"), "time")))
    return inside.groupBy("stationcode", "_episode").agg(
        F.min("time").alias("start_time"), F.max("_end").alias("end_time"), F.count_if(polluted).alias("polluted_hours"), peak.alias("_peak"),
        F.avg("pm25").alias("mean_pm25"), *[ratio(both(c, c), both(c, "pm25")).alias(f"{c}_share") for c in SHARES],
    ).where(F.col("polluted_hours") >= least).select(
        "stationcode", "start_time", "end_time", "polluted_hours", F.col("_peak.pm25").alias("peak_pm25"), F.col("_peak.time").alias("peak_time"),
        "mean_pm25", *[f"{c}_share" for c in SHARES])


POLLUTION_EPISODES_SQL = f"""{SERIES_SQL},
p AS (SELECT stationcode, time, pm25, lag(time) OVER (PARTITION BY stationcode ORDER BY time) AS before FROM s WHERE pm25 > 75),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR time - before > INTERVAL 6 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY stationcode ORDER BY time) AS i FROM p),
e AS (SELECT stationcode, min(time) AS a, max(time) AS b, count(*) AS polluted_hours, max(pm25) AS peak_pm25, arg_max(time, (pm25, -epoch(time))) AS peak_time
      FROM n GROUP BY stationcode, i HAVING count(*) >= 12)
SELECT e.stationcode, a AS start_time, b AS end_time, polluted_hours, peak_pm25, peak_time, avg(s.pm25) AS mean_pm25,
  {', '.join(f"sum({c}) FILTER (s.pm25 IS NOT NULL) / nullif(sum(s.pm25) FILTER ({c} IS NOT NULL), 0) AS {c}_share" for c in SHARES)}
FROM e JOIN s ON s.stationcode = e.stationcode AND s.time BETWEEN a AND b GROUP BY ALL"""


def _great_circle(a: str, b: str):
    """Kilometres between two positions given as structs of radians."""
    half = lambda x: F.sin(x / 2) * F.sin(x / 2)
    h = half(F.col(f"{a}.lat") - F.col(f"{b}.lat")) + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * half(F.col(f"{a}.lon") - F.col(f"{b}.lon"))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def station_neighbours(positions: DataFrame, radius: float) -> DataFrame:
    """(stationcode, neighbour, km) for all stations within ``radius``. Stations meet in
    bands of latitude as wide as the radius, so far ones are never compared."""
    place = positions.where("longitude is not null and latitude is not null").select(
        "stationcode", F.struct(F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon")).alias("here"))
    band = F.floor(F.col("here.lat") * EARTH_KM / radius).cast("int")
    others = place.select(F.col("stationcode").alias("neighbour"), F.col("here").alias("there"), band.alias("band"))
    near = place.withColumn("band", F.explode(F.array(band - 1, band, band + 1))).join(others, "band").where("stationcode <> neighbour")
    return near.select("stationcode", "neighbour", _great_circle("here", "there").alias("km")).where(F.col("km") <= radius)


def spatial_consistency(spark: SparkSession, data_dir: str, k: int = 5, radius: float = 100.0) -> DataFrame:
    """Each station-hour's PM2.5 beside the median of the ``k`` nearest stations within
    ``radius`` kilometres that report in the same hour."""
    positions = station_positions(common.station_list(spark, data_dir), common.table(spark, data_dir, "site_positions").where("longitude is not null and latitude is not null"))
    s = common.series(spark, data_dir, species=["pm25"]).where("pm25 is not null")
    # Dealt out by hour first, so that what every station tells its many neighbours stays in its task.
    hours = s.select(F.col("stationcode").alias("neighbour"), "time", F.col("pm25").alias("theirs")).repartition("time")
    told = hours.join(F.broadcast(station_neighbours(positions, radius)), "neighbour")
    nearest = told.groupBy("stationcode", "time").agg(F.slice(F.sort_array(F.collect_list(F.struct("km", "neighbour", "theirs"))), 1, k).alias("_near"))
    values = F.array_sort(F.transform("_near", lambda x: x["theirs"]))
    middle = (F.get("_values", F.floor((F.size("_values") - 1) / 2).cast("int")) + F.get("_values", F.floor(F.size("_values") / 2).cast("int"))) / 2
    joined = s.join(nearest, ["stationcode", "time"], "left").withColumn("_values", values).withColumn("neighbour_median", middle)
    return joined.select("stationcode", "time", "pm25", F.when(F.col("_near").isNull(), 0).otherwise(F.size("_near")).alias("neighbours"),
                         "neighbour_median", ratio("pm25", "neighbour_median").alias("ratio"))


SPATIAL_CONSISTENCY_SQL = f"""{SERIES_SQL},
listed AS (SELECT * FROM station_list WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
placed AS (SELECT stationcode, radians(longitude) AS lon, radians(latitude) AS lat FROM
  (SELECT * FROM listed UNION ALL SELECT * FROM site_positions WHERE stationcode NOT IN (SELECT stationcode FROM listed))),
near AS (SELECT a.stationcode, b.stationcode AS neighbour,
    2 * {EARTH_KM} * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM placed a JOIN placed b ON a.stationcode <> b.stationcode),
told AS (SELECT n.stationcode, s.time, s.pm25, row_number() OVER (PARTITION BY n.stationcode, s.time ORDER BY km, neighbour) AS i
  FROM near n JOIN s ON s.stationcode = n.neighbour WHERE km <= 100 AND s.pm25 IS NOT NULL),
m AS (SELECT stationcode, time, count(*) AS neighbours, median(pm25) AS neighbour_median FROM told WHERE i <= 5 GROUP BY ALL)
SELECT s.stationcode, s.time, s.pm25, CAST(coalesce(neighbours, 0) AS INTEGER) AS neighbours, neighbour_median, s.pm25 / neighbour_median AS ratio
FROM s LEFT JOIN m ON m.stationcode = s.stationcode AND m.time = s.time WHERE s.pm25 IS NOT NULL"""
