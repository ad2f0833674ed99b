"""Protocol number to name lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.numeric import is_finite

# IANA protocol numbers named by the profiling notebooks.
PROTOCOL_NAMES = {
    1: "ICMP", 2: "IGMP", 6: "TCP", 17: "UDP", 47: "GRE",
    50: "ESP", 51: "AH", 58: "ICMPv6", 89: "OSPF",
}

# Protocols the dashboard shows by name (tag text to display name).
DASHBOARD_PROTOCOL_NAMES = {"1": "ICMP", "6": "TCP", "17": "UDP", "47": "GRE"}


def protocol_number(col) -> Column:
    """Averaged protocol number rounded half to even; null for null, NaN or infinity."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_finite(c), F.bround(c, 0)).try_cast("bigint")


def protocol_name(col) -> Column:
    """Name of a (possibly fractional) protocol number; 'Other' when unknown or not finite."""
    lookup = F.create_map(*[x for k, v in PROTOCOL_NAMES.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, protocol_number(col)), F.lit("Other"))


def dashboard_protocol_name(col) -> Column:
    """Dashboard display name of a protocol tag: a known number's name, any other text itself."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for kv in DASHBOARD_PROTOCOL_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)
