"""Daily weather-station data on Spark: ingest, profile, label, train and score."""

__version__ = "0.1.0"
