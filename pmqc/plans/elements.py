"""Trace-element QC jobs (elements converted to ug/m3)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import count_present
from pmqc.operators import profile, rules
from pmqc.operators import series as series_ops
from pmqc.plans import common
from pmqc.plans.common import SERIES_UG_SQL

ELEMENTS = catalog.ELEMENT_SERIES_COLUMNS
ELEMENT_IDS = sorted(catalog.ELEMENTS)


def element_series(spark: SparkSession, data_dir: str, rows: str = "element", with_pm25: bool = True) -> DataFrame:
    """Element columns (ug/m3) and PM2.5. ``rows="element"`` aggregates only
    element and PM2.5 readings; ``"all"`` keeps every hour of the series."""
    ids = None if rows == "all" else ELEMENT_IDS + [24]
    cols = (["pm25"] if with_pm25 else []) + ELEMENTS
    s = series_ops.wide_species(common.kept(spark, data_dir, parameter_ids=ids), cols)
    return series_ops.to_micrograms(s)


def element_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element reading outside its plausible range, with the limit."""
    s = element_series(spark, data_dir, with_pm25=False)
    long = profile.long_species(s, ELEMENTS).where(F.col("value").isNotNull())
    limits = spark.createDataFrame(
        [(c, lo, hi) for c, (lo, hi) in rules.ELEMENT_LIMITS.items()], "species string, lo double, hi double"
    )
    out = long.join(F.broadcast(limits), "species")
    side = F.when(F.col("lo").isNotNull() & (F.col("value") < F.col("lo")), "low").when(F.col("value") > F.col("hi"), "high")
    return out.select("stationcode", "time", "species", "value", "lo", "hi", side.alias("side")).where(F.col("side").isNotNull())


def _limits_sql():
    rows = ", ".join(f"('{c}', {lo if lo is not None else 'NULL'}::DOUBLE, {hi}::DOUBLE)" for c, (lo, hi) in rules.ELEMENT_LIMITS.items())
    return f"lim(species, lo, hi) AS (VALUES {rows})"


def _unpivot(cols, source="s"):
    return " UNION ALL ".join(f"SELECT stationcode, time, '{c}' AS species, {c} AS value FROM {source}" for c in cols)


ELEMENT_RANGE_FLAGS_SQL = SERIES_UG_SQL + f""",
{_limits_sql()},
l AS (SELECT * FROM ({_unpivot(ELEMENTS)}) WHERE value IS NOT NULL),
j AS (SELECT l.*, lo, hi, CASE WHEN lo IS NOT NULL AND value < lo THEN 'low' WHEN value > hi THEN 'high' END AS side
      FROM l JOIN lim USING (species))
SELECT stationcode, time, species, value, lo, hi, side FROM j WHERE side IS NOT NULL"""


def element_qc(s: DataFrame) -> DataFrame:
    """Element total, mass check against PM2.5 and range counts per hour
    with at least one element."""
    present = count_present(ELEMENTS)
    s = s.where(present > 0)
    total = rules.element_total(ELEMENTS)
    range_count = sum((F.coalesce(rules.element_out_of_range(c), F.lit(False))).cast("int") for c in ELEMENTS)
    s = s.withColumns({"el_total": total, "range_count": range_count, "_present": present})
    s = s.withColumn("mass_flag", F.col("el_total") > F.col("pm25"))
    return s.withColumns(
        {
            "range_flag": F.col("range_count") > 0,
            "valid_elements": F.when(F.coalesce(F.col("mass_flag"), F.lit(False)), F.lit(0)).otherwise(F.col("_present")),
        }
    )


def element_station_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element total, mass flag, range count and flag and valid element count
    per station-hour with elements."""
    s = element_qc(element_series(spark, data_dir))
    return s.select("stationcode", "time", "el_total", "mass_flag", "range_count", "range_flag", "valid_elements")


def _out_sql(c):
    lo, hi = rules.ELEMENT_LIMITS[c]
    cond = f"{c} > {hi}" + (f" OR {c} < {lo}" if lo is not None else "")
    return f"coalesce({cond}, false)::INTEGER"


ELEMENT_STATION_QC_SQL = SERIES_UG_SQL + f""",
e AS (SELECT stationcode, time, {' + '.join(f'coalesce({c}, 0)' for c in ELEMENTS)} AS el_total,
        ({' + '.join(_out_sql(c) for c in ELEMENTS)})::INTEGER AS range_count,
        ({' + '.join(f'({c} IS NOT NULL)::INTEGER' for c in ELEMENTS)})::INTEGER AS present, pm25 FROM s),
f AS (SELECT *, el_total > pm25 AS mass_flag FROM e WHERE present > 0)
SELECT stationcode, time, el_total, mass_flag, range_count, range_count > 0 AS range_flag,
  (CASE WHEN mass_flag THEN 0 ELSE present END)::INTEGER AS valid_elements FROM f"""


def _median(arr):
    n = F.size(arr)
    mid_hi = F.element_at(arr, (n / 2).cast("int") + 1)
    mid_lo = F.element_at(arr, (n / 2).cast("int"))
    return F.when(n % 2 == 1, F.element_at(arr, ((n + 1) / 2).cast("int"))).otherwise((mid_lo + mid_hi) / F.lit(2.0))


def isolated_element_values(spark: SparkSession, data_dir: str, half: int = 3, z: float = 3.0) -> DataFrame:
    """Hampel test per element and station: values further than z * 1.4826 *
    MAD from the median of the rows within ``half`` positions (the station's
    series rows, whatever the gap).

    The series rows are numbered once per station; the element values are
    then unpivoted (non-NULL only) and a range frame over the row number
    gathers each window, so hours without elements cost nothing beyond the
    numbering."""
    s = element_series(spark, data_dir, rows="all", with_pm25=False)
    s = s.withColumn("_pos", F.row_number().over(Window.partitionBy("stationcode").orderBy("time")))
    long = profile.long_species(s, ELEMENTS, keep=("time", "_pos")).where(F.col("value").isNotNull())
    frame = Window.partitionBy("stationcode", "species").orderBy("_pos").rangeBetween(-half, half)
    vals = F.array_sort(F.collect_list("value").over(frame))
    long = long.withColumn("_vals", vals).withColumn("med", _median(F.col("_vals")))
    dev = F.array_sort(F.transform("_vals", lambda v: F.abs(v - F.col("med"))))
    long = long.withColumn("mad", _median(dev))
    hit = (F.col("mad") > 0) & (F.abs(F.col("value") - F.col("med")) > F.lit(z * 1.4826) * F.col("mad"))
    return long.where(hit).select("stationcode", "time", "species", "value", "med", "mad")


ISOLATED_ELEMENT_VALUES_SQL = SERIES_UG_SQL + f""",
p AS (SELECT *, row_number() OVER (PARTITION BY stationcode ORDER BY time) AS pos FROM s),
l AS (SELECT * FROM ({' UNION ALL '.join(f"SELECT stationcode, time, pos, '{c}' AS species, {c} AS value FROM p" for c in ELEMENTS)}) WHERE value IS NOT NULL),
w AS (SELECT *, median(value) OVER (PARTITION BY stationcode, species ORDER BY pos RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS med,
        list(value) OVER (PARTITION BY stationcode, species ORDER BY pos RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS vals FROM l),
m AS (SELECT *, list_median(list_transform(vals, lambda v: abs(v - med))) AS mad FROM w)
SELECT stationcode, time, species, value, med, mad FROM m WHERE mad > 0 AND abs(value - med) > 3 * 1.4826 * mad"""
