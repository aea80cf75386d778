"""Slow, pure-Python reference implementations used to verify the output of the Spark jobs."""
