"""Profiling jobs over the station-hour series: completeness, summaries,
quantiles, composition, correlations, trend lines, box plots, histograms,
samples, steps, gaps and extremes. Elements are reported in ug/m3."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions import chemistry as chem
from pmqc.functions.expressions import ntz_literal, count_present, ratio
from pmqc.functions.hashing import key_hash, key_hash_sql
from pmqc.operators import profile
from pmqc.plans import common
from pmqc.plans.carbon import COMPLETE, PASSES
from pmqc.plans.common import SERIES_SQL, SERIES_UG_SQL

SPECIES = catalog.SPECIES_COLUMNS
MAJOR = catalog.MAJOR_COLUMNS


def _unpivot_sql(cols, source="s", keep=("stationcode",)) -> str:
    k = ", ".join(keep)
    return " UNION ALL ".join(f"SELECT {k}, '{c}' AS species, {c} AS value FROM {source}" for c in cols)


def species_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and species: hours present, hours missing, present share."""
    s = common.series(spark, data_dir, micrograms=True)
    return profile.completeness(s, SPECIES).select("stationcode", "species", "present", "missing", "present_share")


SPECIES_COMPLETENESS_SQL = SERIES_UG_SQL + f""",
l AS ({_unpivot_sql(SPECIES)})
SELECT stationcode, species, count(value) AS present, count(*) - count(value) AS missing,
  count(value)::DOUBLE / count(*) AS present_share
FROM l GROUP BY stationcode, species"""


def incomplete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where PM or any of the eight ions is missing, with how many."""
    cols = catalog.PM_COLUMNS + catalog.ION_COLUMNS
    s = common.series(spark, data_dir, species=cols)
    n_missing = F.lit(len(cols)) - count_present(cols)
    return s.select("stationcode", "time", n_missing.alias("n_missing")).where(F.col("n_missing") > 0)


_ION_VIEW = catalog.PM_COLUMNS + catalog.ION_COLUMNS
INCOMPLETE_HOURS_SQL = SERIES_SQL + f""",
n AS (SELECT stationcode, time, ({' + '.join(f'({c} IS NULL)::INTEGER' for c in _ION_VIEW)})::INTEGER AS n_missing FROM s)
SELECT * FROM n WHERE n_missing > 0"""

DESCRIBE_PERCENTILES = (0.5, 0.7, 0.8, 0.85, 0.9, 0.95)


def species_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, p50..p95 and max per station and species."""
    s = common.series(spark, data_dir, micrograms=True)
    return profile.describe(s, SPECIES, DESCRIBE_PERCENTILES)


SPECIES_DESCRIBE_SQL = SERIES_UG_SQL + f""",
l AS ({_unpivot_sql(SPECIES)})
SELECT stationcode, species, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  {', '.join(f'quantile_cont(value, {q}) AS {profile.percentile_name(q)}' for q in DESCRIBE_PERCENTILES)}, max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY stationcode, species"""


def species_quantile(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """One exact (linearly interpolated) quantile per station and species."""
    s = common.series(spark, data_dir, micrograms=True)
    return profile.quantile(s, SPECIES, q)


SPECIES_QUANTILE_SQL = SERIES_UG_SQL + f""",
l AS ({_unpivot_sql(SPECIES)})
SELECT stationcode, species, quantile_cont(value, 0.95) AS value FROM l WHERE value IS NOT NULL GROUP BY stationcode, species"""


def species_quantile_approx(spark: SparkSession, data_dir: str, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile per station and species (bounded memory)."""
    s = common.series(spark, data_dir, micrograms=True)
    return profile.quantile(s, SPECIES, q, approx=True, accuracy=accuracy)


def mean_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ion and element's mean and its share of its family's summed means."""
    s = common.series(spark, data_dir, species=catalog.ION_COLUMNS + catalog.ELEMENT_SERIES_COLUMNS, micrograms=True)
    fams = {"ion": catalog.ION_COLUMNS, "element": catalog.ELEMENT_SERIES_COLUMNS}
    return profile.mean_composition(s, fams).select("stationcode", "family", "species", "mean", "share")


MEAN_COMPOSITION_SQL = SERIES_UG_SQL + f""",
l AS (SELECT 'ion' AS family, * FROM ({_unpivot_sql(catalog.ION_COLUMNS)}) UNION ALL
      SELECT 'element', * FROM ({_unpivot_sql(catalog.ELEMENT_SERIES_COLUMNS)})),
m AS (SELECT stationcode, family, species, avg(value) AS mean FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT stationcode, family, species, mean, mean / sum(mean) OVER (PARTITION BY stationcode, family) AS share FROM m"""


def species_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 12 PM, ion and carbon columns."""
    s = common.series(spark, data_dir, species=MAJOR)
    return profile.correlation_matrix(s, MAJOR)


def _corr_sql(source, cols):
    parts = []
    for a, b in sorted(tuple(sorted(p)) for p in combinations(cols, 2)):
        parts.append(
            f"SELECT stationcode, '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
            f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
            f"FROM {source} GROUP BY stationcode"
        )
    return "\nUNION ALL\n".join(parts)


SPECIES_CORRELATION_SQL = SERIES_SQL + "\n" + _corr_sql("s", MAJOR)


def pairwise_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """y = intercept + slope*x for every pair x < y of the 12 major columns."""
    s = common.series(spark, data_dir, species=MAJOR)
    pairs = [tuple(sorted(p)) for p in combinations(MAJOR, 2)]
    return profile.line_fits(s, pairs).where(F.col("n") >= 1)


def _fit_sql(source, x, y, label_cols, where="TRUE"):
    slope = f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / regr_sxx({y}, {x}) END"
    return (
        f"SELECT stationcode, {label_cols}, regr_count({y}, {x}) AS n, {slope} AS slope, "
        f"regr_avgy({y}, {x}) - ({slope}) * regr_avgx({y}, {x}) AS intercept, "
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) * regr_sxy({y}, {x}) / (regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r2 "
        f"FROM {source} WHERE {where} GROUP BY stationcode HAVING regr_count({y}, {x}) >= 1"
    )


PAIRWISE_FITS_SQL = SERIES_SQL + "\n" + "\nUNION ALL\n".join(
    _fit_sql("s", x, y, f"'{x}' AS x, '{y}' AS y") for x, y in sorted(tuple(sorted(p)) for p in combinations(MAJOR, 2))
)


def species_line_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three standard trend lines per station: NH4 equivalents on anion
    equivalents, OC on EC over strict carbon hours, Si on Ca."""
    s = common.series(
        spark, data_dir, species=["pm10", "pm25", "so4", "no3", "nh4", "oc", "ec", "el_si", "el_ca"], micrograms=True
    )
    s = s.withColumns({"anion_eq": chem.anion_equivalents(), "nh4_eq": chem.ammonium_equivalents()})
    strict = (
        (chem.oc_share() <= 0.3) & (chem.ec_share() <= 0.2) & (chem.tc_share() <= 0.5)
        & (chem.oc_ec_ratio() >= 0.6) & (chem.oc_ec_ratio() <= 10)
    )
    s = s.withColumns({"_oc_strict": F.when(strict, F.col("oc")), "_ec_strict": F.when(strict, F.col("ec"))})
    fits = profile.line_fits(s, [("anion_eq", "nh4_eq"), ("_ec_strict", "_oc_strict"), ("el_ca", "el_si")])
    line = F.when(F.col("y") == "nh4_eq", "sna").when(F.col("y") == "_oc_strict", "carbon").otherwise("dust")
    return fits.where(F.col("n") >= 1).select("stationcode", line.alias("line"), "n", "slope", "intercept", "r2")


SPECIES_LINE_FITS_SQL = SERIES_UG_SQL + f""",
e AS (SELECT *, so4*2/96 + no3/62 AS anion_eq, nh4/18 AS nh4_eq FROM s),
c AS (SELECT * FROM s WHERE {COMPLETE} AND {PASSES})
{_fit_sql('e', 'anion_eq', 'nh4_eq', "'sna' AS line")}
UNION ALL {_fit_sql('c', 'ec', 'oc', "'carbon' AS line")}
UNION ALL {_fit_sql('s', 'el_ca', 'el_si', "'dust' AS line")}"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and flier counts per station and major species."""
    s = common.series(spark, data_dir, species=MAJOR)
    return profile.box_stats(s, MAJOR).select(
        "stationcode", "species", "q1", "median", "q3", "lo_whisker", "hi_whisker", "fliers"
    )


BOX_STATS_SQL = SERIES_SQL + f""",
l AS (SELECT * FROM ({_unpivot_sql(MAJOR)}) WHERE value IS NOT NULL),
q AS (SELECT stationcode, species, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM l GROUP BY stationcode, species)
SELECT q.stationcode, q.species, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS fliers
FROM l JOIN q ON l.stationcode = q.stationcode AND l.species = q.species
GROUP BY q.stationcode, q.species, q1, median, q3"""


def pair_histogram(spark: SparkSession, data_dir: str, x: str = "oc", y: str = "ec", bins: int = 10) -> DataFrame:
    """Joint equal-width bin counts of two species per station."""
    s = common.series(spark, data_dir, species=[x, y] if x != y else [x])
    return profile.pair_histogram(s, x, y, bins)


def _bin_sql(v, bins=10):
    lo = f"min({v}) OVER (PARTITION BY stationcode)"
    hi = f"max({v}) OVER (PARTITION BY stationcode)"
    return f"CASE WHEN {hi} = {lo} THEN 1 ELSE least(CAST(floor(({v} - {lo}) / (({hi} - {lo}) / {float(bins)})) AS INTEGER) + 1, {bins}) END"


PAIR_HISTOGRAM_SQL = SERIES_SQL + f""",
b AS (SELECT stationcode, {_bin_sql('oc')} AS x_bin, {_bin_sql('ec')} AS y_bin FROM s WHERE oc IS NOT NULL AND ec IS NOT NULL)
SELECT stationcode, x_bin, y_bin, count(*) AS n FROM b GROUP BY ALL"""


def sample_hours(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 0) -> DataFrame:
    """A reproducible random sample of ``n`` hours per station: each hour's
    draw is a hash of its key and the seed, and a per-station top-n keeps
    the smallest draws (Spark limits each group before the full sort)."""
    s = common.series(spark, data_dir, species=["pm25", "oc", "ec"])
    w = Window.partitionBy("stationcode").orderBy(key_hash("stationcode", "time", seed), "time")
    return s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select(
        "stationcode", "time", "pm25", "oc", "ec"
    )


SAMPLE_HOURS_SQL = SERIES_SQL + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY stationcode ORDER BY {key_hash_sql()}, time) AS rk FROM s)
SELECT stationcode, time, pm25, oc, ec FROM r WHERE rk <= 3"""


def step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM10 and PM2.5 signed steps from the previous hour and steps relative
    to the current value."""
    s = common.series(spark, data_dir, species=["pm10", "pm25"])
    w = Window.partitionBy("stationcode").orderBy("time")
    s = s.withColumns({"pm10_step": F.col("pm10") - F.lag("pm10").over(w), "pm25_step": F.col("pm25") - F.lag("pm25").over(w)})
    return s.select(
        "stationcode", "time", "pm10_step", ratio(F.abs(F.col("pm10_step")), F.col("pm10")).alias("pm10_rel"),
        "pm25_step", ratio(F.abs(F.col("pm25_step")), F.col("pm25")).alias("pm25_rel"),
    )


STEP_CHANGES_SQL = SERIES_SQL + """,
d AS (SELECT stationcode, time, pm10, pm25, pm10 - lag(pm10) OVER w AS pm10_step, pm25 - lag(pm25) OVER w AS pm25_step
      FROM s WINDOW w AS (PARTITION BY stationcode ORDER BY time))
SELECT stationcode, time, pm10_step, abs(pm10_step) / pm10 AS pm10_rel, pm25_step, abs(pm25_step) / pm25 AS pm25_rel FROM d"""

STEP_SPECIES = ["pm10", "pm25", "so4", "no3", "nh4", "oc", "ec"]
STEP_PERCENTILES = (0.05, 0.5, 0.8, 0.9, 0.95, 0.99)


def step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of |hour-to-hour step| per station and species."""
    s = common.series(spark, data_dir, species=STEP_SPECIES)
    w = Window.partitionBy("stationcode").orderBy("time")
    steps = s.select("stationcode", *[F.abs(F.col(c) - F.lag(c).over(w)).alias(c) for c in STEP_SPECIES])
    long = profile.long_species(steps, STEP_SPECIES, keep=()).where(F.col("value").isNotNull())
    qs = list(STEP_PERCENTILES)
    agg = long.groupBy("stationcode", "species").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.percentile("value", F.array(*[F.lit(q) for q in qs])).alias("_p"), F.max("value").alias("max"),
    )
    return agg.select("stationcode", "species", "n", "mean",
                      *[F.col("_p")[i].alias(profile.percentile_name(q)) for i, q in enumerate(qs)], "max")


STEP_PROFILE_SQL = SERIES_SQL + f""",
d AS (SELECT stationcode, {', '.join(f'abs({c} - lag({c}) OVER w) AS {c}' for c in STEP_SPECIES)}
      FROM s WINDOW w AS (PARTITION BY stationcode ORDER BY time)),
l AS (SELECT * FROM ({_unpivot_sql(STEP_SPECIES, 'd')}) WHERE value IS NOT NULL)
SELECT stationcode, species, count(*) AS n, avg(value) AS mean,
  {', '.join(f'quantile_cont(value, {q}) AS {profile.percentile_name(q)}' for q in STEP_PERCENTILES)}, max(value) AS max
FROM l GROUP BY stationcode, species"""


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours since the station's previous reported hour."""
    s = common.series(spark, data_dir, species=[])
    w = Window.partitionBy("stationcode").orderBy("time")
    return s.select("stationcode", "time", F.timestamp_diff("HOUR", F.lag("time").over(w), F.col("time")).alias("gap_hours"))


TIME_GAPS_SQL = SERIES_SQL + """
SELECT stationcode, time, date_diff('hour', lag(time) OVER (PARTITION BY stationcode ORDER BY time), time) AS gap_hours FROM s"""


def top_hours(spark: SparkSession, data_dir: str, column: str = "oc", k: int = 6) -> DataFrame:
    """Each station's ``k`` highest hours of a species (earlier time first on
    ties). A per-station rank filter; Spark limits each group early."""
    s = common.series(spark, data_dir, species=[column]).where(F.col(column).isNotNull())
    w = Window.partitionBy("stationcode").orderBy(F.col(column).desc(), F.col("time"))
    return s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "stationcode", "time", F.col(column).alias("value"), "rank"
    )


TOP_HOURS_SQL = SERIES_SQL + """,
r AS (SELECT stationcode, time, oc AS value, row_number() OVER (PARTITION BY stationcode ORDER BY oc DESC, time)::INTEGER AS rank
      FROM s WHERE oc IS NOT NULL)
SELECT * FROM r WHERE rank <= 6"""


def rows_at_max(spark: SparkSession, data_dir: str, column: str = "oc") -> DataFrame:
    """Every hour at which a station reaches its maximum of a species."""
    s = common.series(spark, data_dir, species=[column]).where(F.col(column).isNotNull())
    w = Window.partitionBy("stationcode")
    s = s.withColumn("_max", F.max(column).over(w))
    return s.where(F.col(column) == F.col("_max")).select("stationcode", "time", F.col(column).alias("value"))


ROWS_AT_MAX_SQL = SERIES_SQL + """
SELECT stationcode, time, oc AS value FROM s WHERE oc IS NOT NULL QUALIFY oc = max(oc) OVER (PARTITION BY stationcode)"""

EPISODE_START = datetime(2023, 1, 10, 0, 0)
EPISODE_END = datetime(2023, 1, 20, 0, 0)


def episode_slice(spark: SparkSession, data_dir: str, start: datetime = EPISODE_START, end: datetime = EPISODE_END) -> DataFrame:
    """Hours strictly between ``start`` and ``end`` of every station."""
    s = common.series(spark, data_dir, species=["pm10", "pm25", "oc", "ec"])
    lo, hi = ntz_literal(start), ntz_literal(end)
    return s.where((F.col("time") > lo) & (F.col("time") < hi)).select("stationcode", "time", "pm10", "pm25", "oc", "ec")


EPISODE_SLICE_SQL = SERIES_SQL + f"""
SELECT stationcode, time, pm10, pm25, oc, ec FROM s
WHERE time > TIMESTAMP '{EPISODE_START:%Y-%m-%d %H:%M:%S}' AND time < TIMESTAMP '{EPISODE_END:%Y-%m-%d %H:%M:%S}'"""
