"""Market-data analytics on Spark: prices, posts, news and economic series, from raw files to forecasts."""

__version__ = "0.1.0"
