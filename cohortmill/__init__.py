"""Cohort extraction, table publishing and score analysis for cognitive-test results on Spark."""

__version__ = "0.1.0"
