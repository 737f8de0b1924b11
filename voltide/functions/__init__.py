"""Column builders used by the operators."""

from voltide.functions.columns import (
    full_window,
    is_valid_bar,
    is_valid_price,
    nan_to_null,
    regime_of,
    strip_ticker,
)

__all__ = [
    "full_window",
    "is_valid_bar",
    "is_valid_price",
    "nan_to_null",
    "regime_of",
    "strip_ticker",
]
