"""Readers for the network's tables, each with a fixed schema.

Paths are passed in by the caller: ``data_dir`` is a folder holding one
Parquet dataset per table (``<data_dir>/<name>.parquet``, a file or a
partitioned folder). Fixed schemas keep the column types stable whatever the
files infer, and let Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("lst", T.TimestampNTZType()),
        T.StructField("stationcode", T.StringType()),
        T.StructField("parameterid", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("qccode", T.IntegerType()),
    ]
)

PARAMETER_INFO_SCHEMA = T.StructType(
    [T.StructField("parameterid", T.IntegerType()), T.StructField("name", T.StringType())]
)

QC_CODES_SCHEMA = T.StructType([T.StructField("qccode", T.IntegerType()), T.StructField("name", T.StringType())])

SITES_SCHEMA = T.StructType(
    [
        T.StructField("stationcode", T.StringType()),
        T.StructField("statecode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened", T.DateType()),
    ]
)

STATION_LIST_SCHEMA = T.StructType(
    [
        T.StructField("stationcode", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

SITE_REGISTER_SCHEMA = T.StructType(
    [T.StructField("uniquecode", T.LongType()), T.StructField("position", T.StringType())]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "parameter_info": PARAMETER_INFO_SCHEMA,
    "qc_codes": QC_CODES_SCHEMA,
    "sites": SITES_SCHEMA,
    "station_list": STATION_LIST_SCHEMA,
    "site_positions": STATION_LIST_SCHEMA,
    "site_register": SITE_REGISTER_SCHEMA,
    "hour_files": TEXT_LINES_SCHEMA,
    "station_files": TEXT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """``path`` as a pattern that matches only itself. A file stream takes a folder
    or a pattern, so this lets it read a table that is one file as well."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


@contextmanager
def few_listing_tasks(spark: SparkSession, tasks: int = 16) -> Iterator[None]:
    """List files in a few tasks while a reader is set up inside this block.

    By default every folder gets a task of its own, which takes much longer than
    the listing where a year has thousands of small folders."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), tasks)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_list")


def read_station_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The station list as landed: a headed UTF-8 CSV of code and coordinates."""
    return spark.read.csv(path, header=True, schema=STATION_LIST_SCHEMA, encoding="UTF-8")


def read_site_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """An external site list as a headed CSV (``uniquecode``, ``position``)."""
    return spark.read.csv(path, header=True, schema=SITE_REGISTER_SCHEMA, encoding="UTF-8")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower=None, upper=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a database table (e.g. one monthly readings table) over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; filters applied afterwards are
    pushed into the database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
