"""Ad click and impression metrics on Spark, from the event topic to the dashboard."""

__version__ = "0.1.0"
