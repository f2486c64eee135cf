"""Demand and revenue forecasting for a network of care sites, on Spark."""

__version__ = "0.1.0"
