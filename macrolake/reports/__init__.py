"""Reporting datasets for dashboards, analysis and pipeline monitoring."""
