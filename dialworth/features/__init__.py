"""Spark ML stages for imputing, scaling and encoding columns."""
