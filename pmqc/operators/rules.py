"""Chemistry quality-control rules.

Each rule adds a nullable boolean column: true is suspect, false passed,
NULL not evaluable (an input is missing). Thresholds are parameters with the
network's standard values as defaults. Rules that look at the previous or
next hour use the station's preceding/following row of the series in time
order, whatever the gap. ``mask_where`` blanks flagged values and
``retention`` counts what each rule rejects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmqc.catalog import ELEMENT_SERIES_COLUMNS
from pmqc.functions import chemistry as chem
from pmqc.functions.expressions import col, outside, ratio

# Plausible element concentration ranges in ug/m3: (low, high), low NULL
# when only an upper limit applies. Calcium and silicon are crustal and must
# lie between 0.1 and 10; iron may reach 2; any other element at most 1.
ELEMENT_LIMITS = {c: (None, 1.0) for c in ELEMENT_SERIES_COLUMNS}
ELEMENT_LIMITS.update({"el_ca": (0.1, 10.0), "el_si": (0.1, 10.0), "el_fe": (None, 2.0)})


def series_window(by=("stationcode",), order="time"):
    return Window.partitionBy(*by).orderBy(order)


def step(c: str, by=("stationcode",)) -> Column:
    """Signed change from the preceding row; NULL on the first row or when
    either value is NULL."""
    return F.col(c) - F.lag(c).over(series_window(by))


def relative_step(c: str, by=("stationcode",)) -> Column:
    """|step| divided by the current value."""
    return ratio(F.abs(step(c, by)), F.col(c))


# ---- PM ---------------------------------------------------------------


def flag_pm_ratio(df: DataFrame, hi: float = 12.8, name: str = "pm_ratio_flag") -> DataFrame:
    """PM10 more than ``hi`` times PM2.5 is implausible."""
    return df.withColumn(name, chem.pm_ratio() > F.lit(hi))


def flag_pm_steps(df: DataFrame, rise_hi: float = 30.0, rel_hi: float = 0.3, abs_hi: float = 27.0,
                  by=("stationcode",)) -> DataFrame:
    """PM2.5 rises by more than ``rise_hi`` (falls pass), changes by more than
    ``rel_hi`` of its level, or PM2.5/PM10 move by ``abs_hi`` or more."""
    df = df.withColumns({"_pm25_step": step("pm25", by), "_pm10_step": step("pm10", by)})
    return df.withColumns(
        {
            "rise_flag": F.col("_pm25_step") > F.lit(rise_hi),
            "rel_flag": ratio(F.abs(F.col("_pm25_step")), F.col("pm25")) > F.lit(rel_hi),
            "abs_flag": (F.abs(F.col("_pm25_step")) >= F.lit(abs_hi)) | (F.abs(F.col("_pm10_step")) >= F.lit(abs_hi)),
        }
    ).drop("_pm25_step", "_pm10_step")


# ---- ions --------------------------------------------------------------


def flag_sna_balance(df: DataFrame, lo: float = 0.7, hi: float = 1.3, name: str = "sna_flag") -> DataFrame:
    """Anion/ammonium equivalent balance outside the closed band [lo, hi]."""
    return df.withColumn(name, outside(chem.sna_balance(), lo, hi))


def flag_charge_ratio(df: DataFrame, hi: float = 2.0, name: str = "charge_flag") -> DataFrame:
    """Anion to cation equivalent ratio of ``hi`` or more."""
    return df.withColumn(name, chem.charge_ratio() >= F.lit(hi))


def exempt_conditions(df: DataFrame, clean_hi: float = 15.0, dust_lo: float = 0.3) -> DataFrame:
    """Clean hours (PM2.5 <= ``clean_hi``) and dusty hours (PM2.5/PM10 <
    ``dust_lo``), where ion rules do not apply. ``exempt_both`` requires both
    (the rule as applied in practice); ``exempt_either`` either (as stated in
    the method description). Three-valued logic throughout."""
    clean = F.col("pm25") <= F.lit(clean_hi)
    dust = chem.fine_share() < F.lit(dust_lo)
    return df.withColumns({"clean": clean, "dust": dust}).withColumns(
        {"exempt_both": F.col("clean") & F.col("dust"), "exempt_either": F.col("clean") | F.col("dust")}
    )


def flag_neighbour_spike(df: DataFrame, cols=("nh4", "no3", "so4"), hi: float = 0.4,
                         by=("stationcode",)) -> DataFrame:
    """A value differing by more than ``hi`` of itself from BOTH neighbours."""
    w = series_window(by)
    out = {}
    for c in cols:
        x = F.col(c)
        prev_rel = ratio(F.abs(x - F.lag(c).over(w)), x)
        next_rel = ratio(F.abs(x - F.lead(c).over(w)), x)
        out[f"{c}_spike"] = F.when(prev_rel.isNotNull() & next_rel.isNotNull(),
                                   (prev_rel > F.lit(hi)) & (next_rel > F.lit(hi)))
    return df.withColumns(out)


# ---- carbon ------------------------------------------------------------


def flag_carbon_shares(df: DataFrame, oc_hi: float = 0.3, ec_hi: float = 0.2, tc_hi: float = 0.5,
                       ratio_lo: float = 0.6, ratio_hi: float = 10.0) -> DataFrame:
    """The four carbon plausibility rules: OC share of PM2.5, EC share, total
    carbon share and the OC/EC ratio band."""
    return df.withColumns(
        {
            "oc_flag": chem.oc_share() > F.lit(oc_hi),
            "ec_flag": chem.ec_share() > F.lit(ec_hi),
            "tc_flag": chem.tc_share() > F.lit(tc_hi),
            "ratio_flag": outside(chem.oc_ec_ratio(), ratio_lo, ratio_hi),
        }
    )


def carbon_passes() -> Column:
    """True when a complete carbon hour passes all four carbon rules."""
    return ~(F.col("oc_flag") | F.col("ec_flag") | F.col("tc_flag") | F.col("ratio_flag"))


def strict_carbon(df: DataFrame, **limits) -> DataFrame:
    """Complete carbon hours (pm25, oc, ec present) with the four rule flags
    and ``passes``."""
    complete = df.where(F.col("pm25").isNotNull() & F.col("oc").isNotNull() & F.col("ec").isNotNull())
    return flag_carbon_shares(complete, **limits).withColumn("passes", carbon_passes())


def strict_carbon_flags_all(df: DataFrame, **limits) -> DataFrame:
    """Adds ``carbon_strict`` to every row: true when a complete carbon hour
    fails any carbon rule, false when it passes, NULL when incomplete."""
    complete = F.col("pm25").isNotNull() & F.col("oc").isNotNull() & F.col("ec").isNotNull()
    flagged = flag_carbon_shares(df, **limits)
    return flagged.withColumn("carbon_strict", F.when(complete, ~carbon_passes())).drop(
        "oc_flag", "ec_flag", "tc_flag", "ratio_flag")


def flag_absolute_step(df: DataFrame, cols, hi: float, suffix: str = "_flag", by=("stationcode",)) -> DataFrame:
    """|change from the preceding row| >= ``hi``."""
    return df.withColumns({f"{c}{suffix}": F.abs(step(c, by)) >= F.lit(hi) for c in cols})


# ---- elements ----------------------------------------------------------


def element_total(cols=None) -> Column:
    """Sum of the non-NULL element concentrations (ug/m3)."""
    cols = cols or ELEMENT_SERIES_COLUMNS
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols])


def element_out_of_range(c: str) -> Column:
    lo, hi = ELEMENT_LIMITS[c]
    x = F.col(c)
    cond = x > F.lit(hi)
    if lo is not None:
        cond = cond | (x < F.lit(lo))
    return cond


# ---- applying flags ------------------------------------------------------


def mask_where(df: DataFrame, cols, flag, suffix: str = "_adj") -> DataFrame:
    """Adjusted copies of ``cols``: NULL where ``flag`` is true, else the
    value (a NULL flag keeps it). The raw columns stay."""
    flag = col(flag)
    return df.withColumns({f"{c}{suffix}": F.when(flag, F.lit(None)).otherwise(F.col(c)) for c in cols})


def retention(df: DataFrame, rules: dict, by=("stationcode",), evaluable: dict | None = None) -> DataFrame:
    """Per group and rule: rows the rule could evaluate, rows it rejects and
    the kept share, in one aggregation. ``rules`` maps a rule name to its
    flag column; a rule is evaluable where its flag is not NULL unless
    ``evaluable`` gives another condition."""
    evaluable = evaluable or {}
    aggs = []
    for name, flag in rules.items():
        ok = evaluable.get(name, col(flag).isNotNull())
        aggs += [
            F.count_if(ok).alias(f"{name}__e"),
            F.count_if(ok & F.coalesce(col(flag), F.lit(False))).alias(f"{name}__r"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule"), F.col(f"{n}__e").alias("evaluable"), F.col(f"{n}__r").alias("rejected"))
                for n in rules
            ]
        )
    ).alias("r")
    long = wide.select(*by, stack).select(*by, "r.rule", "r.evaluable", "r.rejected")
    return long.withColumn(
        "kept_share", F.lit(1.0) - F.try_divide(F.col("rejected").cast("double"), F.col("evaluable").cast("double"))
    )
