"""The station-hour series as a kept table, refreshed month by month.

The table is partitioned by month and bucketed by station. Jobs that go through
a station's hours in order can read it without a shuffle, and months whose
readings come again are rewritten alone.

With ``spark.conf.set("pmqc.series.table", name)`` the jobs of a session that work on
the series read this table instead of the raw readings. Jobs that filter the readings
of one species family go on doing so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import ntz_literal
from pmqc.operators import series as ops
from pmqc.session import shared_output_dir

SETTING = "pmqc.series.table"
KEY = ["stationcode", "time"]


def open_series_table(spark: SparkSession, name: str, path: str, buckets: int = 64) -> None:
    """Register the table kept at ``path`` as ``name`` in this session. A new path
    starts an empty table; an existing one must be opened with its own ``buckets``."""
    columns = ", ".join(["stationcode BIGINT", "time TIMESTAMP_NTZ", *[f"{c} DOUBLE" for c in catalog.SPECIES_COLUMNS], "month STRING"])
    # Adds no rows, but makes sure that the folder is there.
    spark.createDataFrame([], columns).write.mode("append").partitionBy("month").parquet(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (month) CLUSTERED BY (stationcode) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)


def read_series_table(spark: SparkSession, name: str, species: list[str] | None = None, start=None, end=None) -> DataFrame:
    """The series from ``start`` to before ``end``; other months are not read."""
    rows = spark.table(name).where("stationcode is not null")
    if start is not None:
        rows = rows.where((F.col("month") >= F.date_format(ntz_literal(start), "yyyyMM")) & (F.col("time") >= ntz_literal(start)))
    if end is not None:
        rows = rows.where((F.col("month") <= F.date_format(ntz_literal(end), "yyyyMM")) & (F.col("time") < ntz_literal(end)))
    return rows.select(*KEY, *(catalog.SPECIES_COLUMNS if species is None else species))


def refresh_series_table(readings: DataFrame, stations: DataFrame, name: str, months: list[str] | None = None,
                         report_dir: str | None = None) -> DataFrame:
    """Take in ``readings`` that came again and return every value that changed, as
    (stationcode, time, species, old_value, new_value).

    ``readings`` replace all earlier ones of ``months`` (YYYYMM, default all months).
    Only months whose series differs are rewritten. New files are written beside the
    old ones and take their place at the end, so a refresh that fails leaves the
    series as it was. The report is kept in ``report_dir``."""
    spark = readings.sparkSession
    month = lambda c: F.date_format(c, "yyyyMM")
    old = spark.table(name).where("stationcode is not null")
    if months is not None:
        readings, old = readings.where(month("lst").isin(months)), old.where(F.col("month").isin(months))

    values = F.struct(*catalog.SPECIES_COLUMNS)
    new_dir = shared_output_dir(spark, "refreshed-series")
    ops.wide_species(ops.kept_readings(readings, stations)).write.parquet(new_dir)
    new = spark.read.parquet(new_dir)
    both = old.select(*KEY, values.alias("old")).join(new.select(*KEY, values.alias("new")), KEY, "full")
    changed = F.filter(
        F.array(*[F.struct(F.lit(c).alias("species"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in catalog.SPECIES_COLUMNS]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]),
    )
    # An hour can come or go without any value; it still belongs to the series.
    moved = F.col("old").isNull() != F.col("new").isNull()
    report_dir = report_dir or shared_output_dir(spark, "series-changes")
    both.select(*KEY, changed.alias("changes"), moved.alias("moved")).where((F.size("changes") > 0) | F.col("moved")).write.mode("overwrite").parquet(report_dir)
    report = spark.read.parquet(report_dir)

    touched = [r[0] for r in report.select(month("time")).distinct().collect()]  # one for each month
    if touched:
        rows = new.withColumn("month", month("time")).where(F.col("month").isin(touched))
        # A row without a station makes sure that a month which lost all its rows is replaced.
        rows = rows.unionByName(spark.createDataFrame([(m,) for m in touched], "month string"), allowMissingColumns=True)
        buckets = int(spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").first()["data_type"])
        rows.repartition(buckets, "stationcode").select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return report.select(*KEY, F.inline("changes"))

