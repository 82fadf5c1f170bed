"""Currency exchange rates."""

from marketlake.plans.currencies.series import (
    extend_fx_extremes,
    fx_profile,
    prices_in_usd,
    refresh_fx,
    stale_currencies,
)

__all__ = [
    "extend_fx_extremes",
    "fx_profile",
    "prices_in_usd",
    "refresh_fx",
    "stale_currencies",
]
