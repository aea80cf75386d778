"""Reusable DataFrame transformations. Some materialize intermediate tables; none publishes one."""
