"""Parsing of the text values found in marketplace exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layouts accepted per source, tried in this order.
SHOPEE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "dd/MM/yyyy HH:mm")
TIKTOK_TIME_FORMATS = ("dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")
WHATSAPP_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm:ss", "dd/MM/yyyy")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_money(col: Column) -> Column:
    """Whole-rupiah amount from export text: 'Rp 15.000', '15,000', '15000.0' all give 15000.

    Trim, drop 'Rp', trim, drop one trailing '.0', drop every '.' and ',', then read an
    integer. Anything unreadable, and null, gives 0. Decimal marks are deleted rather than
    interpreted, since the shop's amounts are whole rupiah.
    """
    s = strip_ws(col)
    s = strip_ws(F.regexp_replace(s, "Rp", ""))
    s = F.regexp_replace(s, r"\.0$", "")
    s = F.regexp_replace(s, r"[.,]", "")
    return F.coalesce(s.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_int(col: Column) -> Column:
    """Integer count from text; unreadable or null gives 0."""
    return F.coalesce(strip_ws(col).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal number from text ('45.000' is 45); unreadable or null gives 0."""
    return F.coalesce(strip_ws(col).try_cast(f"decimal({precision},{scale})"),
                      F.lit(0).cast(f"decimal({precision},{scale})"))


def parse_time(col: Column, formats: tuple[str, ...]) -> Column:
    """Zone-less timestamp from text, trying each layout in turn; null if none fits.

    ``try_to_timestamp`` only decides whether the text fits a layout; the value itself is
    built by ``to_timestamp_ntz``, so the wall-clock time is kept exactly whatever the
    session time zone (no daylight-saving shifts).
    """
    s = strip_ws(col)
    parsed = [F.when(F.try_to_timestamp(s, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))
              for fmt in formats]
    return F.coalesce(*parsed)
