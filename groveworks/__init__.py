"""Tabular classification on Spark: prepare, train, evaluate, promote and serve random forests."""

__version__ = "0.1.0"
