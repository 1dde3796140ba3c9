"""IPv4 dotted quads <-> unsigned 32-bit ids, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ipv4_to_id(text: Column) -> Column:
    """a.b.c.d -> a*2^24 + b*2^16 + c*2^8 + d; NULL unless four groups of 1-3 digits, each <= 255.

    Leading zeros are allowed (``010.000.001.002`` is 10.0.1.2); host names and IPv6 give NULL.
    """
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    packed = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.when(text.rlike(DOTTED_QUAD), F.when(in_range, packed))


def id_to_ipv4(ident: Column) -> Column:
    """Inverse of :func:`ipv4_to_id`: four bytes high to low, decimal, no leading zeros."""
    parts = [F.shiftright(ident, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)
