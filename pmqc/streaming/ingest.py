"""Keep hourly snapshots current as readings land (Structured Streaming).

Readings files landing in a folder are read as a file stream. The series is a
streaming aggregation: Spark's state store holds the maximum of each parameter per
station and hour, so the state grows with the station-hours, not with the batches, and
a late or repeated reading meets its own maximum whenever it comes.

Each micro-batch hands on the station-hours it touched (``foreachBatch``). Those that
really changed are merged into the kept rows, a table by day, and the folders of
their hours are rewritten completely. The merged days are written aside first. If a
run is cut while it replaces days or hours, the replayed batch takes them from there.

The final snapshots do not depend on how the input was cut into batches. The
streaming checkpoint records which files were processed, so a restarted query resumes
after them. For large networks choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which does not need to hold all
station-hours in memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pmqc import catalog
from pmqc.functions.expressions import round_half_even
from pmqc.operators import series as ops
from pmqc.sources import writers
from pmqc.sources.tables import READINGS_SCHEMA, read_station_list, stream_path, table_path

KEY = ["stationcode", "time"]
ROWS_SCHEMA = "stationcode bigint, time timestamp_ntz, " + ", ".join(f"{c} double" for c in catalog.SPECIES_COLUMNS) + ", day string"


def snapshot_of_hours(rows: DataFrame, stations: DataFrame, hours: DataFrame) -> DataFrame:
    """Snapshot rows for ``hours`` (one column ``time``): every listed station at each
    hour, with coordinates rounded half to even and the species of that hour."""
    grid = stations.where(F.col("stationcode").isNotNull()).select(
        "stationcode", round_half_even("longitude", 3).alias("longitude"), round_half_even("latitude", 3).alias("latitude"),
    ).crossJoin(hours)
    return grid.join(rows, KEY, "left").select(*KEY, "longitude", "latitude", *catalog.SPECIES_COLUMNS)


def read_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept station-hours with a reading."""
    return spark.read.schema(ROWS_SCHEMA).parquet(state_dir)


def _is_merged(spark: SparkSession, aside: str, epoch: int) -> bool:
    """Whether an earlier attempt at this batch got as far as writing its merged days."""
    try:
        return not spark.read.schema("epoch bigint").parquet(f"{aside}/epoch").where(F.col("epoch") == epoch).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def process_batch(touched: DataFrame, epoch: int, stations: DataFrame, state_dir: str, out_dir: str, aside: str) -> None:
    """Merge one micro-batch's station-hours and rewrite the hours that changed."""
    spark = touched.sparkSession
    # Always evaluated, also when replayed: this is what moves the state store on.
    touched = touched.withColumn("day", F.date_format("time", "yyyyMMdd")).checkpoint()
    if not _is_merged(spark, aside, epoch):
        days = [r[0] for r in touched.select("day").distinct().collect()]
        old = read_rows(spark, state_dir).where(F.col("day").isin(days))
        new = touched.subtract(old).checkpoint()
        if new.isEmpty():
            return
        changed_days = new.select("day").distinct()
        rest = old.join(changed_days, "day", "left_semi").join(new, KEY, "left_anti")
        merged = rest.withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True)))
        merged.write.mode("overwrite").parquet(f"{aside}/days")
        spark.createDataFrame([(epoch,)], "epoch bigint").write.mode("overwrite").parquet(f"{aside}/epoch")
    merged = spark.read.schema(f"{ROWS_SCHEMA}, fresh boolean").parquet(f"{aside}/days")
    (merged.drop("fresh").repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(state_dir))
    hours = merged.where("fresh").select("time").distinct()
    writers.write_hourly_snapshots(snapshot_of_hours(merged, stations, hours), out_dir)


def start_snapshot_ingest(spark: SparkSession, source_dir: str, stations: DataFrame, out_dir: str, state_dir: str,
                          checkpoint_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over readings files in ``source_dir``
    matching ``pattern``. ``available_now`` processes what has landed and
    stops; otherwise it keeps running. ``state_dir`` keeps the station-hours."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    stations = stations.select("stationcode", "longitude", "latitude")
    series = ops.wide_species(ops.valid_observations(reader.parquet(source_dir), stations))
    # The table exists from the start, so it can be read before any reading is kept.
    spark.createDataFrame([], ROWS_SCHEMA).write.mode("append").partitionBy("day").parquet(state_dir)
    writer = series.writeStream.outputMode("update").foreachBatch(
        lambda df, epoch: process_batch(df, epoch, stations, state_dir, out_dir, f"{checkpoint_dir}/merged")
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_snapshot(spark: SparkSession, state_dir: str, stations: DataFrame) -> DataFrame:
    """The snapshot of every hour with a kept reading, as the folders hold it."""
    rows = read_rows(spark, state_dir)
    return snapshot_of_hours(rows, stations, rows.select("time").distinct())


def incremental_snapshot_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the readings table of ``data_dir`` until
    everything landed is processed, and return the resulting snapshot rows
    of every hour with a kept catalog reading."""
    from pmqc.session import shared_output_dir

    work = work_dir or shared_output_dir(spark, "snapshot-ingest")
    stations = read_station_list(spark, data_dir)
    q = start_snapshot_ingest(spark, stream_path(table_path(data_dir, "readings")), stations, f"{work}/snapshots", f"{work}/state",
                              f"{work}/checkpoint")
    q.awaitTermination()
    return current_snapshot(spark, f"{work}/state", stations)


def _ingest_sql() -> str:
    """The snapshot the stream converges to, as SQL: every listed station at
    every hour with a kept catalog reading."""
    from pmqc.plans.common import SERIES_SQL
    from pmqc.plans.extraction import CATALOG_IDS_SQL

    return SERIES_SQL + f""",
hours AS (SELECT DISTINCT time FROM kept WHERE parameterid IN ({CATALOG_IDS_SQL}))
SELECT l.stationcode, h.time, round_even(l.longitude * 1000, 0) / 1000 AS longitude,
  round_even(l.latitude * 1000, 0) / 1000 AS latitude, {', '.join('s.' + c for c in catalog.SPECIES_COLUMNS)}
FROM station_list l CROSS JOIN hours h LEFT JOIN s ON s.stationcode = l.stationcode AND s.time = h.time"""


INCREMENTAL_SNAPSHOT_INGEST_SQL = _ingest_sql()
