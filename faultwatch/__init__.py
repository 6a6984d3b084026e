"""Outage monitoring and alerting for critical electrical asset groups, on Apache Spark."""

__version__ = "0.1.0"
