"""From raw readings to the wide station-hour series.

Readings arrive long: (lst, stationcode, parameterid, value, qccode), with
several instruments per key, repeats, late and off-hour rows, junk station
codes and invalid values. The operators here keep the usable readings, reduce
instruments to one value, choose the carbon measurement method and pivot the
species into one row per (station, hour): the table every QC job starts from.

Scale: the wide series is built with ONE aggregation keyed by
(stationcode, time) that evaluates every species as a conditional maximum.
With a few species Spark combines map-side and shuffles at most one row per key
and map task; with many, readings are shuffled first, so that the memory of a
task depends on the size of a shuffle partition and not on that of the files.
The station list is joined as a semi join; Spark broadcasts it when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pmqc import catalog
from pmqc.functions.expressions import ntz_literal, on_the_hour, positive, station_code


def kept_readings(
    readings: DataFrame,
    station_list: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    parameter_ids: list[int] | None = None,
) -> DataFrame:
    """Readings usable for the series: QC code 0, value >= 0, exactly on the
    hour, inside [start, end), from a listed station.

    Returns (stationcode bigint, time, parameterid, value); repeats are kept.
    A reading at 10:30 is dropped, not moved to 10:00.
    """
    df = readings.where((F.col("qccode") == 0) & (F.col("value") >= 0))
    if start is not None:
        df = df.where(F.col("lst") >= ntz_literal(start))
    if end is not None:
        df = df.where(F.col("lst") < ntz_literal(end))
    if parameter_ids is not None:
        df = df.where(F.col("parameterid").isin(parameter_ids))
    df = df.where(on_the_hour("lst")).select(
        station_code("stationcode").alias("stationcode"),
        F.col("lst").alias("time"),
        "parameterid",
        "value",
    )
    listed = station_list.select("stationcode").where(F.col("stationcode").isNotNull())
    return df.join(listed, "stationcode", "left_semi")


def valid_observations(readings, station_list, start=None, end=None) -> DataFrame:
    """Kept readings of the 47 catalog parameters only."""
    return kept_readings(readings, station_list, start, end, parameter_ids=catalog.CATALOG_IDS)


def reporting_stations(readings: DataFrame, months: list[str]) -> DataFrame:
    """(month, stationcode) of the stations with any reading in these months (YYYYMM),
    whatever its quality code, parameter or minute."""
    return (
        readings.where(F.col("value").isNotNull())
        .select(F.date_format("lst", "yyyyMM").alias("month"), station_code("stationcode").alias("stationcode"))
        .where(F.col("month").isin(months) & F.col("stationcode").isNotNull())
        .distinct()
    )


def station_positions(station_list: DataFrame, site_positions: DataFrame) -> DataFrame:
    """(stationcode, longitude, latitude): as listed if both coordinates are, else as surveyed."""
    listed = station_list.where("longitude is not null and latitude is not null").withColumn("rank", F.lit(1))
    both = listed.unionByName(site_positions.withColumn("rank", F.lit(2)))
    place = F.min(F.struct("rank", "longitude", "latitude"))
    return both.groupBy("stationcode").agg(place.alias("p")).select("stationcode", "p.longitude", "p.latitude")


def instrument_max(valid: DataFrame) -> DataFrame:
    """One value per (station, hour, parameter): the maximum over instruments,
    with the number of readings it came from. A zero maximum stays 0."""
    return valid.groupBy("stationcode", "time", "parameterid").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("n_readings")
    )


#: Up to so many species columns are aggregated before the shuffle, too. A row of more
#: columns is large, and a task would hold one for every hour in its part of the files.
FEW_MAXIMA = 12


def _max_of(pid: int):
    return F.max(F.when(F.col("parameterid") == F.lit(pid), F.col("value")))


def _present(pid: int):
    return F.max(F.col("parameterid") == F.lit(pid))


def _station_scope_carbon(method_ids: list[int]):
    """First positive maximum in method priority order."""
    return F.coalesce(*[positive(f"_m{pid}") for pid in method_ids])


def _method_name(method_ids: list[int]):
    branches = None
    for pid in method_ids:
        cond = positive(f"_m{pid}").isNotNull()
        label = F.lit(catalog.CARBON[pid][1])
        branches = F.when(cond, label) if branches is None else branches.when(cond, label)
    return branches


def wide_species(kept: DataFrame, species: list[str] | None = None) -> DataFrame:
    """Pivot kept readings into one row per (stationcode, time).

    A species is the maximum reading, NULL when absent or <= 0; ``oc``/``ec``
    take the first positive channel in method priority order at that
    station. Elements stay in ng/m3 as read. Rows exist for every
    station-hour with a kept reading, even of a non-catalog parameter.
    ``species`` limits the columns computed (the default is all 41).
    """
    wanted = catalog.SPECIES_COLUMNS if species is None else species
    needed: list[int] = []
    for c in wanted:
        if c == "oc":
            needed += catalog.OC_METHODS
        elif c == "ec":
            needed += catalog.EC_METHODS
        else:
            needed += [pid for pid, name in catalog.SINGLE_ID_COLUMNS.items() if name == c]
    aggs = [_max_of(pid).alias(f"_m{pid}") for pid in needed]
    if len(aggs) > FEW_MAXIMA:
        kept = kept.repartition("stationcode", "time")
    if aggs:
        grouped = kept.groupBy("stationcode", "time").agg(*aggs)
    else:
        grouped = kept.select("stationcode", "time").distinct()
    out = [F.col("stationcode"), F.col("time")]
    for c in wanted:
        if c == "oc":
            out.append(_station_scope_carbon(catalog.OC_METHODS).alias("oc"))
        elif c == "ec":
            out.append(_station_scope_carbon(catalog.EC_METHODS).alias("ec"))
        else:
            pid = next(p for p, name in catalog.SINGLE_ID_COLUMNS.items() if name == c)
            out.append(positive(f"_m{pid}").alias(c))
    return grouped.select(*out)


def station_hour_series(readings, station_list, start=None, end=None, species=None) -> DataFrame:
    """The wide station-hour series S from raw readings (see ``wide_species``)."""
    return wide_species(kept_readings(readings, station_list, start, end), species)


def to_micrograms(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Element columns from ng/m3 to ug/m3 (divide by 1000); PM untouched."""
    cols = [c for c in (columns or catalog.ELEMENT_SERIES_COLUMNS) if c in df.columns]
    return df.withColumns({c: F.col(c) / F.lit(1000.0) for c in cols})


def carbon_by_method(kept: DataFrame, scope: str = "station") -> DataFrame:
    """Choose OC and EC per station-hour from the best measurement method.

    ``scope="station"``: the first channel, in priority order, with a
    positive maximum at that station and hour. ``scope="hour"``: one method
    per hour for the whole network, the first channel with any kept reading
    at any listed station (zeros included); a station lacking that channel
    gets NULL even if it has another. OC and EC are chosen independently.
    Returns (stationcode, time, oc, oc_method, ec, ec_method) for each
    station-hour with a kept carbon reading.
    """
    carbon_ids = sorted(catalog.CARBON)
    carbon = kept.where(F.col("parameterid").isin(carbon_ids))
    grouped = carbon.groupBy("stationcode", "time").agg(
        *[_max_of(pid).alias(f"_m{pid}") for pid in carbon_ids]
    )
    if scope == "station":
        return grouped.select(
            "stationcode",
            "time",
            _station_scope_carbon(catalog.OC_METHODS).alias("oc"),
            _method_name(catalog.OC_METHODS).alias("oc_method"),
            _station_scope_carbon(catalog.EC_METHODS).alias("ec"),
            _method_name(catalog.EC_METHODS).alias("ec_method"),
        )
    if scope != "hour":
        raise ValueError(f"unknown scope {scope!r}")
    # Which channels report anywhere in the network each hour: a small
    # aggregate keyed by hour, joined back (one row per hour).
    per_hour = carbon.groupBy("time").agg(*[_present(pid).alias(f"_h{pid}") for pid in carbon_ids])

    def hour_choice(method_ids):
        value = None
        name = None
        for pid in method_ids:
            cond = F.col(f"_h{pid}")
            v = positive(f"_m{pid}")
            label = F.lit(catalog.CARBON[pid][1])
            value = F.when(cond, v) if value is None else value.when(cond, v)
            name = F.when(cond, label) if name is None else name.when(cond, label)
        return value, name

    oc, oc_name = hour_choice(catalog.OC_METHODS)
    ec, ec_name = hour_choice(catalog.EC_METHODS)
    return grouped.join(per_hour, "time").select(
        "stationcode", "time", oc.alias("oc"), oc_name.alias("oc_method"), ec.alias("ec"), ec_name.alias("ec_method")
    )


def previous_in_series(c: str, by: str = "stationcode", order: str = "time"):
    """The value of ``c`` on the station's preceding row, whatever the gap."""
    return F.lag(c).over(Window.partitionBy(by).orderBy(order))


def next_in_series(c: str, by: str = "stationcode", order: str = "time"):
    return F.lead(c).over(Window.partitionBy(by).orderBy(order))
