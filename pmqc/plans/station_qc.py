"""Whole-station QC runs that chain the rules, detectors, classifiers and
repairs of one species family into one table per station-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.operators import rules
from pmqc.plans import carbon, classifiers, detectors, ions
from pmqc.session import ensure_checkpoint_dir, shared_output_dir

KEY = ["stationcode", "time"]


def carbon_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """OC blanked where its PM2.5 share or total-carbon share rule fires; EC
    blanked where the nine-detector ensemble (OC, EC space) votes outlier.
    One row per hour with a PM or carbon reading."""
    ensure_checkpoint_dir(spark)
    hours = carbon.carbon_series(spark, data_dir, rows="carbon").checkpoint()
    s = hours.withColumns({"oc_flag": chem.oc_share() > F.lit(0.3), "tc_flag": chem.tc_share() > F.lit(0.5)})
    votes = detectors.ensemble(detectors.points_of(hours, "carbon"), detectors.FEATURES["carbon"])
    s = s.join(votes.select(*KEY, "votes", "outlier"), KEY, "left")
    s = rules.mask_where(s, ["oc"], F.col("oc_flag") | F.col("tc_flag"))
    s = rules.mask_where(s, ["ec"], F.col("outlier") == 1)
    return s.select(*KEY, "pm25", "oc", "ec", "oc_flag", "tc_flag", "votes", "outlier", "oc_adj", "ec_adj")


def carbon_station_qc(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0) -> DataFrame:
    """Carbon QC of every station: ratios, the four strict rules, the
    detector ensemble, the three classifiers' predictions of the strict
    label, and the adjusted OC and EC series; one row per complete carbon
    hour (classifier columns NULL for hours left out of training data)."""
    ensure_checkpoint_dir(spark)
    hours = carbon.carbon_series(spark, data_dir, rows="carbon").checkpoint()
    complete = carbon.complete_hours(hours)
    s = rules.strict_carbon(complete)
    s = s.withColumns({"oc_share": chem.oc_share(), "ec_share": chem.ec_share(), "tc_share": chem.tc_share(),
                       "oc_ec": chem.oc_ec_ratio()})
    votes = detectors.ensemble(detectors.points_of(hours, "carbon"), detectors.FEATURES["carbon"])
    s = s.join(votes.select(*KEY, "votes", "outlier"), KEY, "left")
    s = rules.mask_where(s, ["oc"], F.col("oc_flag") | F.col("tc_flag"))
    s = rules.mask_where(s, ["ec"], F.col("outlier") == 1)
    rows = ions.holdout(carbon.labelled_hours(complete), test, seed).checkpoint()
    nb = classifiers.naive_bayes(rows).select(*KEY, F.col("prediction").alias("nb"))
    knn = classifiers.nearest_neighbours(rows).select(*KEY, F.col("prediction").alias("knn"))
    svm = classifiers.support_vectors(rows).select(*KEY, "in_test", F.col("prediction").alias("svm"))
    for part in (nb, knn, svm):
        s = s.join(part, KEY, "left")
    return s.select(*KEY, "pm10", "pm25", "oc", "ec", "oc_share", "ec_share", "tc_share", "oc_ec", "oc_flag", "ec_flag",
                    "tc_flag", "ratio_flag", "passes", "votes", "outlier", "oc_adj", "ec_adj", "in_test", "nb", "knn", "svm")


def ion_station_qc(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """Ion QC of every station: balance measures, SNA balance and charge
    rules, clean/dust exemptions, the sulfate step rule, the nine-detector
    ensemble in the (anion equivalents, NH4) space, masked SO4/NO3/NH4,
    sulfate and chained nitrate imputation; also exports the complete ion
    feature table (one headed CSV folder per station). One row per hour
    with a PM or ion reading."""
    ensure_checkpoint_dir(spark)
    hours = ions.ion_series(spark, data_dir, rows="ion").checkpoint()
    s = rules.exempt_conditions(hours)
    s = s.withColumns({
        "ionic": chem.ionic_sum(), "n_ions": chem.ions_present(), "balance": chem.sna_balance(),
        "ae_ce": chem.charge_ratio(), "so4_rel": rules.relative_step("so4"),
    })
    s = s.withColumns({
        "sna_flag": (F.col("balance") < 0.7) | (F.col("balance") > 1.3),
        "charge_flag": F.col("ae_ce") >= 2.0,
        "so4_step_flag": F.when(~F.coalesce(F.col("exempt_both"), F.lit(False)), F.col("so4_rel") > 0.4),
    })
    votes = detectors.ensemble(detectors.points_of(hours, "ion"), detectors.FEATURES["ion"])
    s = s.join(votes.select(*KEY, "votes", "outlier"), KEY, "left")
    s = rules.mask_where(s, ["so4", "no3", "nh4"], F.col("sna_flag") | (F.col("outlier") == 1))
    so4_fill = ions.sulfate_fill(hours, test, seed).select(*KEY, F.col("so4").alias("so4_imputed"))
    no3_fill = ions.nitrate_fill(hours, test, seed).where("no3_imputed").select(
        *KEY, F.col("no3").alias("no3_imputed"))
    s = s.join(so4_fill, KEY, "left").join(no3_fill, KEY, "left")
    s = s.withColumns({"so4_filled": F.coalesce("so4", "so4_imputed"), "no3_filled": F.coalesce("no3", "no3_imputed")})
    from pmqc.sources import writers

    writers.write_station_csv(ions.complete_ion_hours(hours), out_dir or shared_output_dir(spark, "ion-qc-features"))
    return s.select(*KEY, "pm10", "pm25", *catalog.ION_COLUMNS, "ionic", "n_ions", "balance", "ae_ce", "clean", "dust",
                    "exempt_both", "sna_flag", "charge_flag", "so4_rel", "so4_step_flag", "votes", "outlier",
                    "so4_adj", "no3_adj", "nh4_adj", "so4_filled", "no3_filled")
