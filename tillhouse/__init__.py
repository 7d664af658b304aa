"""Tillhouse: a bronze, silver and gold retail warehouse built from Spark jobs."""
