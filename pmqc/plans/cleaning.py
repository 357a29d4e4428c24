"""Outlier shares, a comparison of QC strategies, and the cleaned series.

All three judge the wide station-hour series with the nine-detector vote of
``detectors.voted_outliers``, alone or beside the threshold rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.functions.expressions import null_sum, outside
from pmqc.operators.series import previous_in_series
from pmqc.plans import common, detectors
from pmqc.session import ensure_checkpoint_dir, shared_output_dir
from pmqc.sources import writers

KEY = ["stationcode", "time"]
YEAR = (datetime(2023, 1, 1), datetime(2024, 1, 1))


def monthly_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, space and month, the share of hours voted outliers. Detectors
    are fitted on all months together, so a rising share means that an analyser drifts."""
    votes = detectors.voted_outliers(common.series(spark, data_dir, species=["so4", "no3", "nh4", "oc", "ec"]))
    return votes.groupBy("stationcode", "space", F.date_format("time", "yyyyMM").alias("month")).agg(
        F.count("*").alias("hours"), F.sum("outlier").cast("bigint").alias("outlier_hours"), F.avg("outlier").alias("outlier_share"))


def qc_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and space, the hours that the threshold rules and the ensemble
    vote keep, and how well the space's two quantities correlate on them."""
    ensure_checkpoint_dir(spark)
    s = common.series(spark, data_dir, species=["pm25", "so4", "no3", "nh4", "oc", "ec"]).checkpoint()
    oc, ec, pm25 = F.col("oc"), F.col("ec"), F.col("pm25")
    carbon_ok = (oc / pm25 <= 0.3) & (ec / pm25 <= 0.2) & ((oc + ec) / pm25 <= 0.5) & (oc / ec).between(0.6, 10)
    anions = chem.anion_equivalents()
    spaces = F.array(
        F.struct(F.lit("carbon").alias("space"), oc.alias("x"), ec.alias("y"), carbon_ok.alias("rule")),
        F.struct(F.lit("ion").alias("space"), anions.alias("x"), F.col("nh4").alias("y"), (anions / (F.col("nh4") / 18)).between(0.7, 1.3).alias("rule")),
    )
    hours = s.where("pm25 is not null").select(*KEY, F.inline(spaces)).where("x is not null and y is not null")
    judged = hours.join(detectors.voted_outliers(s), [*KEY, "space"]).withColumn("vote", F.col("outlier") == 0)

    def correlation(kept):
        x, y = F.when(kept, F.col("x")), F.when(kept, F.col("y"))
        return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.corr(x, y))

    return judged.groupBy("stationcode", "space").agg(
        F.count("*").alias("hours"),
        F.count_if("rule").alias("rule_kept"),
        F.count_if("vote").alias("vote_kept"),
        F.count_if(F.col("rule") & F.col("vote")).alias("both_kept"),
        correlation(F.lit(True)).alias("r_all"),
        correlation(F.col("rule")).alias("r_rule"),
        correlation(F.col("vote")).alias("r_vote"),
    )


def broken_rules(s: DataFrame) -> DataFrame:
    """``s`` (elements in ug/m3) with a boolean column for each threshold rule;
    a comparison with a missing value is false."""
    pm25, step = F.col("pm25"), F.col("pm25") - previous_in_series("pm25")
    exempt = (pm25 <= 15) | (pm25 / F.col("pm10") < 0.3)
    rules = {
        "pm25_step": (step > 30) | (F.abs(step) / pm25 > 0.3),
        "ion_balance": outside(chem.anion_equivalents() / (F.col("nh4") / 18), 0.7, 1.3) & ~F.coalesce(exempt, F.lit(False)),
        "carbon_share": (F.col("oc") / pm25 > 0.3) | ((F.col("oc") + F.col("ec")) / pm25 > 0.5),
        "element_mass": null_sum(catalog.ELEMENT_SERIES_COLUMNS) > pm25,
    }
    return s.withColumns({name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()})


RULE_OF = {
    "pm25": "pm25_step", "so4": "ion_balance", "no3": "ion_balance", "nh4": "ion_balance", "oc": "carbon_share",
    "ec": "outlier_vote", **dict.fromkeys(catalog.ELEMENT_SERIES_COLUMNS, "element_mass"),
}


def quality_controlled_series(spark: SparkSession, data_dir: str, start: datetime = YEAR[0], end: datetime = YEAR[1],
                              out_dir: str | None = None) -> DataFrame:
    """The series of [start, end), judged on its own readings, with implausible
    values blanked and their number in ``n_blanked``. Elements are in ug/m3.

    ``out_dir`` gets the cleaned series (``series``) and every blanked value with
    its rule (``rejected``), by month; a rerun replaces its own period only."""
    ensure_checkpoint_dir(spark)
    s = common.series(spark, data_dir, micrograms=True, start=start, end=end).checkpoint()
    votes = detectors.voted_outliers(s, ["carbon"]).select(*KEY, (F.col("outlier") == 1).alias("outlier_vote"))
    judged = broken_rules(s).join(votes, KEY, "left").withColumn("outlier_vote", F.coalesce("outlier_vote", F.lit(False)))
    values = F.array(*[
        F.when(F.col(rule), F.struct(F.lit(c).alias("species"), F.lit(rule).alias("rule"), F.col(c).alias("value")))
        for c, rule in RULE_OF.items()
    ])
    judged = judged.withColumn("_rejected", F.filter(values, lambda v: v["value"].isNotNull())).checkpoint()
    clean = judged.select(
        *KEY, *[F.when(~F.col(RULE_OF[c]), F.col(c)).alias(c) if c in RULE_OF else F.col(c) for c in catalog.SPECIES_COLUMNS],
        F.size("_rejected").alias("n_blanked"))
    out_dir = out_dir or shared_output_dir(spark, "quality-controlled")
    writers.replace_period(clean, start, end, f"{out_dir}/series")
    writers.replace_period(judged.select(*KEY, F.inline("_rejected")), start, end, f"{out_dir}/rejected")
    return clean
