"""chronolake: versioned, analysis-ready tables from operational snapshots and JSON feeds, on Spark."""

__version__ = "0.1.0"
