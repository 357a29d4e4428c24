"""Reproducible pseudo-random numbers keyed by (station, hour).

Splits and samples must not depend on partitioning or task order, so each
row's draw is a pure integer function of its key and a seed: two rounds of
multiply-add modulo the Mersenne prime 2^31 - 1. Every intermediate stays
below 2^62, so the arithmetic is exact in 64-bit integers and the same
expression can be stated in plain SQL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647
# Multipliers and offsets of the two mixing rounds.
A1, B1, C1 = 1103515245, 40692, 69621
A2, C2 = 48271, 12345

EPOCH = datetime(1970, 1, 1)


def epoch_hours(time_col="time") -> Column:
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.timestamp_diff("HOUR", F.lit(EPOCH.isoformat(sep=" ")).cast("timestamp_ntz"), t)


def key_hash(station_col="stationcode", time_col="time", seed: int = 0) -> Column:
    """A value in [0, 2^31 - 1) that looks uniform over (station, hour)."""
    s = (F.col(station_col) if isinstance(station_col, str) else station_col).cast("bigint")
    h1 = (epoch_hours(time_col) * F.lit(A1) + F.pmod(s, F.lit(MODULUS)) * F.lit(B1) + F.lit(seed * C1 % MODULUS)) % F.lit(MODULUS)
    return (h1 * F.lit(A2) + F.lit(C2)) % F.lit(MODULUS)


def unit_draw(station_col="stationcode", time_col="time", seed: int = 0) -> Column:
    """A draw in [0, 1) with 1e-4 resolution."""
    return (key_hash(station_col, time_col, seed) % F.lit(10000)) / F.lit(10000.0)


def key_hash_sql(station: str = "stationcode", time: str = "time", seed: int = 0) -> str:
    """The same function as SQL text (DuckDB dialect)."""
    hours = f"date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', {time})"
    h1 = f"(({hours}) * {A1} + ({station} % {MODULUS}) * {B1} + {seed * C1 % MODULUS}) % {MODULUS}"
    return f"((({h1}) * {A2} + {C2}) % {MODULUS})"


def unit_draw_sql(station: str = "stationcode", time: str = "time", seed: int = 0) -> str:
    return f"(({key_hash_sql(station, time, seed)}) % 10000) / 10000.0"
