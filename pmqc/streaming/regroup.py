"""Regroup hourly snapshot files into station series as files land.

Landed files arrive as line records (file_name, line_no, text) in a folder
read as a file stream, in any order and cut anywhere: a file's header may come
after its data. So the lines themselves are state, partitioned by (day, epoch).
Each micro-batch decodes the files it touched from all their lines, appends the
(station, hour) rows to a second state table partitioned by (station, epoch),
and rewrites the series folder of every station it touched: the row of the
greatest (file_name, line_no) wins each (station, hour). A replayed batch
overwrites only its own partitions. Repeated delivery of a file changes nothing,
and late files take their place in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pmqc import catalog
from pmqc.sources import text_files, writers
from pmqc.sources.tables import TEXT_LINES_SCHEMA, stream_path, table_path

VALUE_COLUMNS = ["longitude", "latitude", *catalog.SPECIES_COLUMNS]
STATE_SCHEMA = (
    "stationcode bigint, time timestamp_ntz, file_name string, line_no int, "
    + ", ".join(f"{c} double" for c in VALUE_COLUMNS)
    + ", station string, epoch int"
)


LINES_SCHEMA = "file_name string, line_no int, text string, day string, epoch int"


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/rows")


def _touched(state: DataFrame, partition: str, keys: DataFrame, key: str) -> DataFrame:
    """The part of a state table that holds ``keys``: first a range of its
    partitions, which prunes folders, then exactly the keys."""
    low, high = keys.agg(F.min(partition), F.max(partition)).first()
    return state.where(F.col(partition).between(low, high)).join(keys.select(key).distinct(), key, "left_semi")


def process_batch(batch: DataFrame, epoch: int, state_dir: str, out_dir: str) -> None:
    """One micro-batch: remember its lines, decode every file it touched from
    all lines known so far, and rewrite the series of those files' stations."""
    spark = batch.sparkSession
    day = F.coalesce(F.nullif(F.regexp_extract("file_name", "obs_com_([0-9]{8})", 1), F.lit("")), F.lit("none"))
    lines = batch.withColumns({"day": day, "epoch": F.lit(int(epoch))}).checkpoint()
    if lines.isEmpty():
        return
    _write_state(lines, f"{state_dir}/lines", "day")
    known = spark.read.schema(LINES_SCHEMA).parquet(f"{state_dir}/lines")
    rows = text_files.hour_file_rows(_touched(known, "day", lines.select("day", "file_name"), "file_name"))
    rows = rows.withColumns({"station": F.col("stationcode").cast("string"), "epoch": F.lit(int(epoch))}).checkpoint()
    if rows.isEmpty():
        return
    _write_state(rows, f"{state_dir}/rows", "station")
    state = _touched(read_state(spark, state_dir), "station", rows.select("station"), "station")
    writers.write_station_series(text_files.latest_per_key(state, VALUE_COLUMNS), out_dir)


def _write_state(rows: DataFrame, path: str, partition: str) -> None:
    """One file per partition value and epoch; a replay overwrites its own epoch only."""
    (rows.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition, "epoch").parquet(path))


def start_stream_regroup(spark: SparkSession, source_dir: str, out_dir: str, state_dir: str, checkpoint_dir: str,
                         pattern: str = "*.parquet", files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    # The state exists from the start, so it can be read before any line is decoded.
    spark.createDataFrame([], STATE_SCHEMA).write.mode("append").partitionBy("station", "epoch").parquet(f"{state_dir}/rows")
    writer = reader.parquet(source_dir).writeStream.foreachBatch(
        lambda df, epoch: process_batch(df, epoch, state_dir, out_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_series(spark: SparkSession, state_dir: str) -> DataFrame:
    s = text_files.latest_per_key(read_state(spark, state_dir), VALUE_COLUMNS)
    return s.select("stationcode", "time", *VALUE_COLUMNS)


def hour_file_stream_regroup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the regroup stream over the landed hour-file lines of
    ``data_dir`` until everything is processed; return the station series."""
    from pmqc.session import shared_output_dir

    work = work_dir or shared_output_dir(spark, "stream-regroup")
    q = start_stream_regroup(spark, stream_path(table_path(data_dir, "hour_files")), f"{work}/series", f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return current_series(spark, f"{work}/state")


def _regroup_sql() -> str:
    """The series the stream converges to: the batch regroup of all files."""
    from pmqc.plans.files import STATION_SERIES_REGROUP_SQL

    return STATION_SERIES_REGROUP_SQL


HOUR_FILE_STREAM_REGROUP_SQL = _regroup_sql()
