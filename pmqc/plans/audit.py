"""Account for every raw reading: into the series, or lost for one stated reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import on_the_hour, station_code, strip
from pmqc.plans import common
from pmqc.session import shared_output_dir


def judged_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``readings`` with ``outcome``, the first reason that applies: ``off_hour``,
    ``parameter``, ``station``, ``qccode``, ``value``, ``superseded`` by a greater or equal
    reading of another instrument, ``zero``, carbon of a passed-over ``method``, or ``used``.

    Only readings that pass the first five checks are compared with each other, in one
    shuffle by station and hour."""
    listed = stations.where("stationcode is not null").select(F.col("stationcode").alias("_code")).distinct().withColumn("_listed", F.lit(True))
    rows = readings.withColumn("_code", station_code("stationcode")).join(listed, "_code", "left")
    checks = [
        (on_the_hour("lst"), "off_hour"),
        (F.col("parameterid").isin(catalog.CATALOG_IDS), "parameter"),
        (F.col("_listed").isNotNull(), "station"),
        (F.col("qccode") == 0, "qccode"),
        ((F.col("value") >= 0) & ~F.isnan("value"), "value"),
    ]
    failed = F.coalesce(*[F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)) for passes, name in checks])
    rows = rows.withColumn("outcome", failed)

    hour = ["_code", "lst"]
    priority = F.create_map(*[F.lit(x) for pid, (_, _, rank) in catalog.CARBON.items() for x in (pid, rank)])
    species = F.create_map(*[F.lit(x) for pid, (name, _, _) in catalog.CARBON.items() for x in (pid, name)])
    passed = rows.where("outcome is null").repartition(*hour)
    greatest = F.row_number().over(Window.partitionBy(*hour, "parameterid").orderBy(F.desc("value"), "stationcode")) == 1
    passed = passed.withColumn("_greatest", greatest).withColumns({"_rank": priority[F.col("parameterid")], "_species": species[F.col("parameterid")]})
    valid = F.col("_greatest") & (F.col("value") > 0)
    best = F.min(F.when(valid, F.col("_rank"))).over(Window.partitionBy(*hour, "_species"))
    outcome = F.when(~F.col("_greatest"), "superseded").when(F.col("value") == 0, "zero").when(F.col("_rank") > F.col("_best"), "method").otherwise("used")
    passed = passed.withColumn("_best", best).withColumn("outcome", outcome)
    return reduce(DataFrame.unionByName, [part.select(*readings.columns, "outcome") for part in (rows.where("outcome is not null"), passed)])


def reading_intake_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings per station, month and outcome. ``out_dir`` keeps every reading in the
    folder of its outcome, so that the lost ones can be looked up."""
    out_dir = out_dir or shared_output_dir(spark, "reading-outcomes")
    judged = judged_readings(common.readings(spark, data_dir), common.station_list(spark, data_dir))
    judged.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    stored = spark.read.schema(judged.schema).parquet(out_dir)
    return stored.groupBy(strip("stationcode").alias("stationcode"), F.date_format("lst", "yyyyMM").alias("month"), "outcome").agg(F.count("*").alias("readings"))


_CARBON = ", ".join(f"({pid}, '{name}', {rank})" for pid, (name, _, rank) in catalog.CARBON.items())
READING_INTAKE_AUDIT_SQL = f"""
WITH r AS (
  SELECT *, trim(stationcode, ' ' || chr(9) || chr(10) || chr(13)) AS code, CASE
    WHEN date_trunc('hour', lst) <> lst THEN 'off_hour'
    WHEN parameterid NOT IN ({', '.join(map(str, catalog.CATALOG_IDS))}) THEN 'parameter'
    WHEN NOT regexp_full_match(code, '[0-9]+') OR coalesce(TRY_CAST(code AS BIGINT), -1) NOT IN (SELECT stationcode FROM station_list) THEN 'station'
    WHEN qccode IS DISTINCT FROM 0 THEN 'qccode'
    WHEN value IS NULL OR isnan(value) OR value < 0 THEN 'value' END AS lost
  FROM readings
), k AS (
  SELECT *, row_number() OVER (PARTITION BY code, lst, parameterid ORDER BY value DESC) AS i FROM r WHERE lost IS NULL
), m AS (
  SELECT k.*, c.rank, min(CASE WHEN i = 1 AND value > 0 THEN c.rank END) OVER (PARTITION BY code, lst, c.name) AS best
  FROM k LEFT JOIN (VALUES {_CARBON}) c(pid, name, rank) ON c.pid = parameterid
), o AS (
  SELECT code, lst, lost AS outcome FROM r WHERE lost IS NOT NULL
  UNION ALL
  SELECT code, lst, CASE WHEN i > 1 THEN 'superseded' WHEN value = 0 THEN 'zero' WHEN rank > best THEN 'method' ELSE 'used' END FROM m
)
SELECT code AS stationcode, strftime(lst, '%Y%m') AS month, outcome, count(*) AS readings FROM o GROUP BY ALL"""
