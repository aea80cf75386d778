"""Output sinks: keyed topics and Parquet tables that tolerate reruns."""
