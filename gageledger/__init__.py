"""Load, maintain and analyse the calibration records of measuring instruments with Spark."""

__version__ = "0.2.0"
