"""A PySpark warehouse for mixed-frequency economic time series."""

__version__ = "0.1.0"
