"""API latency and reliability reporting on Apache Spark."""

__version__ = "0.1.0"
