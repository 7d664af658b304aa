"""Shared test utilities: row builders, comparison helpers and brute-force reference implementations of the jobs."""
