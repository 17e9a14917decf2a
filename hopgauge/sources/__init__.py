"""Readers for landing folders and raw telemetry tables."""
