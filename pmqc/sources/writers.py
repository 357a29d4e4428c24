"""Sinks for exchanged files.

* per-hour snapshot folders (headed CSV, one folder per hour, NULL as -999.0)
* per-station series folders (headerless CSV, one folder per station)
* per-station feature folders (headed CSV)
* headed CSV reports

Folders are Spark partition directories (``hour=YYYYMMDDHH``,
``station=<code>``). Writes use dynamic partition overwrite, so rerunning a
period or a station replaces exactly the folders it produces and leaves the
others alone. Snapshot and series lines are assembled as text so the file
layout (labels, sentinel, time format) is exactly the exchange format.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmqc import catalog
from pmqc.functions.expressions import decode_missing, encode_missing, format_series_hour, ntz_literal, parse_series_hour
from pmqc.session import ensure_checkpoint_dir
from pmqc.sources.tables import few_listing_tasks

# A separator that never occurs in the data, so a pre-assembled line is
# written verbatim as the single CSV field of its row.
_LINE_SEP = "\u0001"


def _field(c: str):
    return encode_missing(F.col(c)).cast("string")


def _line(key, *rest):
    return F.when(key.isNotNull(), F.concat_ws(",", key, *rest)).otherwise("")


def _write_lines(lines: DataFrame, partition: str, header: str | None, out_dir: str) -> None:
    # An explicit partition count keeps the write at one task per shuffle
    # partition (each writing many folders), not one task per folder.
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        lines.repartition(n, partition)
        .sortWithinPartitions(partition, "_order")
        .drop("_order")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", _LINE_SEP)
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("emptyValue", "")
        .partitionBy(partition)
    )
    if header is not None:
        writer = writer.option("header", "true")
    writer.csv(out_dir)


SNAPSHOT_COLUMNS = ["stationcode", "longitude", "latitude", *catalog.SPECIES_COLUMNS]
SNAPSHOT_HEADER = ",".join(["stationcode", "longitude", "latitude"] + [catalog.COLUMN_TO_LABEL[c] for c in catalog.SPECIES_COLUMNS])


def write_hourly_snapshots(snapshot: DataFrame, out_dir: str) -> None:
    """One headed CSV folder per hour (``hour=YYYYMMDDHH``), one line per
    station, NULL written as -999.0. A row without a station gives a blank line,
    which readers skip: so an hour that lost its stations is replaced too."""
    line = _line(F.col("stationcode").cast("string"), *[_field(c) for c in SNAPSHOT_COLUMNS[1:]])
    lines = snapshot.select(
        F.date_format("time", "yyyyMMddHH").alias("hour"), F.col("stationcode").alias("_order"), line.alias(SNAPSHOT_HEADER)
    )
    _write_lines(lines, "hour", SNAPSHOT_HEADER, out_dir)


def read_hourly_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read snapshot folders written by ``write_hourly_snapshots``."""
    fields = [T.StructField("stationcode", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in SNAPSHOT_COLUMNS[1:]
    ] + [T.StructField("hour", T.StringType())]
    with few_listing_tasks(spark):
        df = spark.read.schema(T.StructType(fields)).option("header", "true").csv(out_dir)
    return df.select(
        "stationcode", F.to_timestamp_ntz(F.col("hour"), F.lit("yyyyMMddHH")).alias("time"),
        *[decode_missing(c).alias(c) for c in SNAPSHOT_COLUMNS[1:]],
    )


SERIES_COLUMNS = ["time", "stationcode", "longitude", "latitude", *catalog.SPECIES_COLUMNS]


def write_station_series(series: DataFrame, out_dir: str, header: bool = False) -> None:
    """One time-ordered, headerless (optionally headed) CSV folder per
    station (``station=<code>``): time as ``YYYY-MM-DD:HH``, the code,
    coordinates and the 41 species, -999.0 for missing values. A row without a
    time gives a blank line, as in ``write_hourly_snapshots``."""
    line = _line(format_series_hour("time"), F.col("stationcode").cast("string"), *[_field(c) for c in SERIES_COLUMNS[2:]])
    # The optional header keeps the historical first label "dateime".
    head = ",".join(["dateime"] + catalog.SERIES_FILE_LABELS[1:])
    lines = series.select(F.col("stationcode").cast("string").alias("station"), F.col("time").alias("_order"),
                          line.alias(head if header else "line"))
    _write_lines(lines, "station", head if header else None, out_dir)


def write_station_csv(df: DataFrame, out_dir: str, key: str = "stationcode") -> None:
    """A headed CSV folder per station, rows in time order."""
    (
        df.repartition(key)
        .sortWithinPartitions(key, "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(key)
        .csv(out_dir)
    )


def read_station_csv(spark: SparkSession, out_dir: str, columns: list[str], key: str = "stationcode") -> DataFrame:
    fields = [T.StructField("time", T.TimestampNTZType())] + [T.StructField(c, T.DoubleType()) for c in columns]
    fields.append(T.StructField(key, T.LongType()))
    df = spark.read.schema(T.StructType(fields)).option("header", "true").csv(out_dir)
    return df.select(key, "time", *columns)


def read_station_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read series folders written by ``write_station_series`` without a header."""
    fields = [T.StructField("hour", T.StringType()), T.StructField("stationcode", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in SERIES_COLUMNS[2:]]
    with few_listing_tasks(spark):
        df = spark.read.schema(T.StructType(fields)).csv(f"{out_dir.rstrip('/')}/station=*")
    return df.select("stationcode", parse_series_hour("hour").alias("time"), *[decode_missing(c).alias(c) for c in SERIES_COLUMNS[2:]])


def replace_period(rows: DataFrame, start: datetime, end: datetime, out_dir: str) -> None:
    """Write ``rows`` (with a ``time`` in [start, end)) as Parquet by month, in place
    of what ``out_dir`` holds for that period; its other hours stay.

    Every month of the period also gets a row without a time, so that a month
    which has no rows any more is replaced too. ``read_period`` leaves it out."""
    spark = rows.sparkSession
    first, last = start.year * 12 + start.month - 1, (end - timedelta(microseconds=1)).year * 12 + (end - timedelta(microseconds=1)).month - 1
    months = [f"{m // 12}{m % 12 + 1:02d}" for m in range(first, last + 1)]
    new = rows.withColumn("month", F.date_format("time", "yyyyMM"))
    new = new.unionByName(spark.createDataFrame([(m,) for m in months], "month string"), allowMissingColumns=True)
    inside = (F.col("time") >= ntz_literal(start)) & (F.col("time") < ntz_literal(end))
    try:
        old = read_period(spark, out_dir, rows.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        ensure_checkpoint_dir(spark)
        new = new.unionByName(old.where(F.col("month").isin(months) & ~inside).checkpoint())
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out_dir)


def read_period(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The rows written by ``replace_period``, with their ``month``."""
    whole = T.StructType([*schema.fields, T.StructField("month", T.StringType())])
    return spark.read.schema(whole).parquet(out_dir).where(F.col("time").isNotNull())


def write_report(df: DataFrame, out_dir: str) -> DataFrame:
    """A small report as one headed CSV file (reports have one row per
    station or site, so a single output file is bounded). The report is
    finished first, in as many tasks as it takes; returns that result."""
    ensure_checkpoint_dir(df.sparkSession)
    done = df.checkpoint()
    done.coalesce(1).write.mode("overwrite").option("header", "true").csv(out_dir)
    return done
