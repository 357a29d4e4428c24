"""Intermediate tables and row identity shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.session import shared_output_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread, not a
    recomputation, and later plans see the table's true size.
    """
    spark = df.sparkSession
    path = shared_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """64-bit key that tells apart rows which repeat an id with another text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
