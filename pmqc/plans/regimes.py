"""Typical particle compositions of the whole network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.operators.clusters import pooled_kmeans
from pmqc.plans import common
from pmqc.session import ensure_checkpoint_dir, shared_output_dir
from pmqc.sources import writers

PARTS = [*catalog.ION_COLUMNS, *catalog.CARBON_COLUMNS]


def composition_regimes(spark: SparkSession, data_dir: str, k: int = 8, report_dir: str | None = None) -> DataFrame:
    """Sort all hours with ions and carbon into ``k`` regimes by their composition.

    Coordinates are the ten species' shares of their sum, so a regime is a mix, such as
    dust or secondary salts, at any concentration. The mean shares and the hours of each
    regime are written to ``report_dir``."""
    ensure_checkpoint_dir(spark)
    hours = common.series(spark, data_dir, species=PARTS).dropna(subset=PARTS)
    total = reduce(lambda a, b: a + b, [F.col(c) for c in PARTS])
    # Rounded, so that one composition at two concentrations is one point.
    shares = hours.select("stationcode", "time", *[F.round(F.col(c) / total, 12).alias(c) for c in PARTS]).checkpoint()
    rows, means, sizes = pooled_kmeans(shares, PARTS, k)
    report = [(i, int(n), *map(float, m)) for i, (n, m) in enumerate(zip(sizes, means, strict=True), 1)]
    schema = "regime int, hours long, " + ", ".join(f"{c} double" for c in PARTS)
    writers.write_report(spark.createDataFrame(report, schema), report_dir or shared_output_dir(spark, "regimes"))
    return rows.select("stationcode", "time", F.col("cluster").alias("regime"), "distance")
