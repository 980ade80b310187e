"""Codecs for catalog and directory values: SIDs, tick counts and months; hashes of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds between 1601-01-01 (the directory's tick epoch) and 1970-01-01.
EPOCH_1601_MICROS = 11_644_473_600_000_000
# Last microsecond of the year 9999, in microseconds since 1970-01-01 UTC.
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999
# A plain decimal number: digits, optionally a fraction.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def sid_hex(sid: Column) -> Column:
    """``0x`` followed by the bytes in upper-case hexadecimal; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.hex(sid))


def ticks_to_timestamp(text: Column) -> Column:
    """A directory time (100 ns ticks since 1601-01-01 UTC, as text) as a timestamp.

    Only a plain decimal number above zero converts; it is truncated to
    microseconds.  Anything else, or a time past the year 9999, gives NULL.
    """
    t = F.trim(text)
    ticks = F.when(t.rlike(_PLAIN_NUMBER), t).try_cast("decimal(38,6)")
    micros = F.floor(ticks / F.lit(10)) - F.lit(EPOCH_1601_MICROS)
    ok = (ticks > 0) & (micros <= F.lit(MAX_TIMESTAMP_MICROS))
    return F.when(ok, F.timestamp_micros(micros.cast("bigint")))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of a row; together they tell different rows apart.

    Hashes pass over NULLs, so which columns are NULL is hashed too.
    """
    parts = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts)
