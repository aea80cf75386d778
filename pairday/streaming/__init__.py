"""Structured Streaming jobs. Each is a dataclass of settings with a ``start`` method."""
