"""Column-expression helpers (JVM-side, codegen friendly) shared by all operators."""

from flowlens.functions.numeric import (
    finite_or_null, finite_or_zero, is_finite, null_if_nan, contains_benign, is_attack,
    shortest_text,
)
from flowlens.functions.protocols import protocol_name, protocol_number, dashboard_protocol_name

__all__ = [
    "finite_or_null", "finite_or_zero", "is_finite", "null_if_nan", "contains_benign",
    "is_attack", "shortest_text", "protocol_name", "protocol_number",
    "dashboard_protocol_name",
]
