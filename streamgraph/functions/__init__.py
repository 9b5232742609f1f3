"""Column-level helpers shared by sources and operators."""

from streamgraph.functions.text import (
    after_first_comma,
    before_first_comma,
    micros_between,
    normalize_name,
    strip_trailing_cr,
    unquote,
    utc_time,
)

__all__ = [
    "after_first_comma",
    "before_first_comma",
    "micros_between",
    "normalize_name",
    "strip_trailing_cr",
    "unquote",
    "utc_time",
]
