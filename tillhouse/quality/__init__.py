"""Data quality tests for each layer, and audits that report failing records and their causes."""
