"""Customer identifiers derived from buyer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the short hashed id space: ids run from 1 to 99,999.
SHORT_ID_SPACE = 99999


def md5_mod(text: Column, modulus: int) -> Column:
    """(md5 digest of the UTF-8 text read as a 128-bit integer) mod ``modulus``.

    The 32 hex digits are folded in four 32-bit chunks, ``acc = (acc * 2^32 + chunk) % m``,
    which stays inside a 64-bit integer for any modulus below 2^31.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(1 << 32) + chunk, F.lit(modulus))
    return acc


def short_customer_id(username: Column, prefix: str = "Shope") -> Column:
    """'<prefix>_nnnnn' from the buyer name; a null name is hashed as 'UNKNOWN'.

    Stable across files and uploads, but different names can share an id.
    """
    n = md5_mod(F.coalesce(username, F.lit("UNKNOWN")), SHORT_ID_SPACE) + 1
    return F.concat(F.lit(prefix + "_"), F.format_string("%05d", n))


def numbered_id(number: Column, prefix: str) -> Column:
    """'<prefix>_nnnnn' from a sequence number (wider numbers keep all digits)."""
    return F.concat(F.lit(prefix + "_"), F.format_string("%05d", number))
