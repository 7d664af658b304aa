"""Reporting queries for dashboards and analysts."""
