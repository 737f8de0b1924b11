"""Feature settings shared by the feature, label and regime operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSettings:
    """Windows and constants of the volatility features.

    Column names are derived from these numbers (``rv_20``, ``vol_std_10``,
    ``fwd_rv_5``), so they are part of the tables' interface.
    """

    horizon: int = 5
    rv_windows: tuple[int, ...] = (10, 20, 60)
    vol_windows: tuple[int, ...] = (10, 20)
    annualization: int = 252
    n_regimes: int = 3

    @property
    def label_col(self) -> str:
        return f"fwd_rv_{self.horizon}"

    @property
    def rv_cols(self) -> list[str]:
        return [f"rv_{n}" for n in self.rv_windows]

    @property
    def volume_cols(self) -> list[str]:
        cols = []
        for n in self.vol_windows:
            cols += [f"vol_mean_{n}", f"vol_std_{n}"]
        return cols

    @property
    def feature_cols(self) -> list[str]:
        """The nine columns added per ticker, in table order."""
        return ["log_return", *self.rv_cols, *self.volume_cols, self.label_col]


DEFAULT_SETTINGS = FeatureSettings()

# Market-index context columns, in table order.
INDEX_COLS = ["vix_close", "vix_volume", "vix_log_return", "vix_rv_10", "vix_rv_20"]

# The thirteen model inputs in their fixed order: index context first, then the
# asset's return, realised volatilities and volume statistics.
MODEL_FEATURES = [
    "vix_close", "vix_volume", "vix_log_return", "vix_rv_10", "vix_rv_20",
    "log_return", "rv_10", "rv_20", "rv_60",
    "vol_mean_10", "vol_std_10", "vol_mean_20", "vol_std_20",
]
