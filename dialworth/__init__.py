"""Dialworth: clean, analyze and price wristwatch listings on Apache Spark."""

__version__ = "0.1.0"
