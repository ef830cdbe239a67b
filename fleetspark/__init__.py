"""Machine telemetry on Spark: document collections, ingest, sensor analysis and failure maps."""

__version__ = "0.1.0"
