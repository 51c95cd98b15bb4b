"""Well production and economics on Spark: from raw CSV feeds to KPIs, models and forecasts."""

__version__ = "0.1.0"
