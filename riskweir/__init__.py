"""Fraud risk scoring for transaction streams, on PySpark."""

__version__ = "0.1.0"
