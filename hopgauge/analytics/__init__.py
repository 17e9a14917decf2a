"""Analytical queries on data quality, signal quality and network topology."""
