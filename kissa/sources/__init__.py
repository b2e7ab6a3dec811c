"""Scans and sinks: landed feeds, CSV folders, form pages and published tables."""
