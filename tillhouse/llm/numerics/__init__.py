"""Lightweight NumPy models that are trained on a sample and then applied inside Spark tasks."""
