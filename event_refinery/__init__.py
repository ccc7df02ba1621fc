"""Turn a raw, at-least-once stream of JSON reservation events into validated Spark tables."""

__version__ = "0.2.0"
