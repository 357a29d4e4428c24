"""Derived chemical measures as column expressions.

Concentrations are in ug/m3. Divisions use ``try_divide`` so a zero divisor
gives NULL rather than an error; NULL inputs propagate unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pmqc.catalog import ION_COLUMNS
from pmqc.functions.expressions import col, count_present, null_sum, ratio


def ionic_sum() -> Column:
    """Sum of the eight ions, a missing ion counted as 0."""
    return null_sum(ION_COLUMNS)


def sna_sum() -> Column:
    """Secondary inorganic ions: sulfate + nitrate + ammonium, NULL as 0."""
    return null_sum(["so4", "no3", "nh4"])


def ions_present() -> Column:
    return count_present(ION_COLUMNS)


def anion_equivalents() -> Column:
    """Sulfate and nitrate in charge equivalents: so4*2/96 + no3/62."""
    return col("so4") * F.lit(2.0) / F.lit(96.0) + col("no3") / F.lit(62.0)


def ammonium_equivalents() -> Column:
    return col("nh4") / F.lit(18.0)


def sna_balance() -> Column:
    """Anion equivalents over ammonium equivalents (1 = fully neutralised)."""
    return ratio(anion_equivalents(), ammonium_equivalents())


def anion_charge() -> Column:
    return col("so4") / F.lit(48.0) + col("no3") / F.lit(62.0) + col("cl") / F.lit(35.5)


def cation_charge() -> Column:
    return (
        col("na_ion") / F.lit(23.0)
        + col("nh4") / F.lit(18.0)
        + col("k_ion") / F.lit(39.0)
        + col("mg_ion") / F.lit(12.0)
        + col("ca_ion") / F.lit(20.0)
    )


def charge_ratio() -> Column:
    """Anion to cation equivalent ratio (AE/CE)."""
    return ratio(anion_charge(), cation_charge())


def oc_share() -> Column:
    return ratio("oc", "pm25")


def ec_share() -> Column:
    return ratio("ec", "pm25")


def tc_share() -> Column:
    return ratio(col("oc") + col("ec"), col("pm25"))


def oc_ec_ratio() -> Column:
    return ratio("oc", "ec")


def pm_ratio() -> Column:
    return ratio("pm10", "pm25")


def fine_share() -> Column:
    return ratio("pm25", "pm10")
