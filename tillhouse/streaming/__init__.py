"""Structured Streaming versions of the loads. Each stores its tables and checkpoint under one root directory."""
