"""Fits with many species: filling gaps of all ions, and forecasting PM2.5."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import count_present, positive, round_half_even
from pmqc.operators.least_squares import fit_columns, solve, triangular_factors
from pmqc.plans import common
from pmqc.session import ensure_checkpoint_dir

IONS = catalog.ION_COLUMNS


def _fitted(coefficients: Column, columns: list[str]) -> Column:
    """Intercept plus slopes times values; a missing value has no slope."""
    terms = [coefficients[i] * F.coalesce(F.col(c), F.lit(0.0)) for i, c in enumerate(columns, 1)]
    return reduce(lambda a, b: a + b, terms, coefficients[0])


def fill_ion_gaps(hours: DataFrame) -> DataFrame:
    """Predict each missing ion of an hour from all ions measured in it.

    A station's hours with all eight ions are reduced to one factor. From it each pattern
    of missing ions that occurs at the station gets its own fits, so rows with
    different gaps need no pass of their own. Fills that are not above 0 after rounding
    and fits that the hours don't determine leave the ion NULL."""
    measured = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(IONS, 1)]))
    rows = hours.select("stationcode", "time", *IONS, measured.alias("_measured")).where(F.size("_measured") > 0)
    gaps = rows.where(F.size("_measured") < len(IONS)).select("stationcode", "_measured").distinct()
    factors = triangular_factors(rows, IONS, ["stationcode"])

    def fit_one(measured: list[int], factor: np.ndarray, target: int) -> np.ndarray | None:
        slopes = None if target in measured else solve(factor, measured, target)
        if slopes is None:
            return None
        whole = np.zeros(1 + len(IONS))
        whole[[0, *measured]] = slopes
        return whole

    def fit(frames):
        for frame in frames:
            fits = [[fit_one(list(m), f, target) for target in range(1, 1 + len(IONS))] for m, f in zip(frame["_measured"], frame["factor"], strict=True)]
            yield pd.DataFrame({"stationcode": frame["stationcode"], "_measured": frame["_measured"], "_fits": fits})

    fits = gaps.join(factors, "stationcode").mapInPandas(fit, "stationcode bigint, _measured array<int>, _fits array<array<double>>")
    joined = rows.join(fits, ["stationcode", "_measured"], "left")
    filled = [F.coalesce(F.col(c), positive(round_half_even(_fitted(F.col("_fits")[i], IONS), 3))).alias(c) for i, c in enumerate(IONS)]
    return joined.select("stationcode", "time", F.size("_measured").alias("_n"), *filled).select(
        "stationcode", "time", *IONS, (count_present(IONS) - F.col("_n")).alias("n_filled"))


def ion_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hours with any ion, their gaps filled from the ions of the same hour."""
    ensure_checkpoint_dir(spark)
    return fill_ion_gaps(common.series(spark, data_dir, species=IONS).checkpoint())


def forecast_pm25(hours: DataFrame, ahead: int = 6, train: float = 0.8) -> DataFrame:
    """PM2.5 ``ahead`` hours later, from PM2.5 and all ions now, beside the present value.

    Each station's model learns from the first ``train`` of its pairs of hours. Forecasts
    begin once the last value learned from is known."""
    now = ["pm25", *IONS]
    later = hours.where("pm25 is not null").select("stationcode", (F.col("time") - F.make_dt_interval(hours=F.lit(ahead))).alias("time"), F.col("pm25").alias("later"))
    station = Window.partitionBy("stationcode")
    pairs = hours.dropna(subset=now).select("stationcode", "time", *now).join(later, ["stationcode", "time"])
    pairs = pairs.withColumns({"_i": F.row_number().over(station.orderBy("time")), "_n": F.count("*").over(station)})
    pairs = pairs.withColumn("_train", F.col("_i") <= F.floor(F.col("_n") * F.lit(train)))
    learned = F.max(F.when(F.col("_train"), F.col("time"))).over(station)
    pairs = pairs.withColumn("_known", learned + F.make_dt_interval(hours=F.lit(ahead))).checkpoint()
    fits = fit_columns(pairs.where("_train"), "later", now, ["stationcode"])
    return pairs.where(~F.col("_train") & (F.col("time") >= F.col("_known"))).join(fits, "stationcode").select(
        "stationcode", (F.col("time") + F.make_dt_interval(hours=F.lit(ahead))).alias("time"), F.col("later").alias("pm25"),
        _fitted(F.col("coefficients"), now).alias("forecast"), F.col("pm25").alias("unchanged"))


def pm25_forecast(spark: SparkSession, data_dir: str, ahead: int = 6, train: float = 0.8) -> DataFrame:
    """Forecasts for every station whose early hours determine a model."""
    ensure_checkpoint_dir(spark)
    return forecast_pm25(common.series(spark, data_dir, species=["pm25", *IONS]).checkpoint(), ahead, train)
