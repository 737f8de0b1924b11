"""voltide: market price-bar analytics on Spark.

Lands raw OHLCV bars, cleans them, attaches a market-volatility index, computes
trailing volatility and volume features with a forward volatility label, cuts the
label into regimes on the training period, and trains and evaluates baseline
classifiers.  Every step is a DataFrame transformation, so Catalyst plans it and
the work spreads over the cluster.
"""

from voltide.settings import FeatureSettings, DEFAULT_SETTINGS

__all__ = ["FeatureSettings", "DEFAULT_SETTINGS"]
