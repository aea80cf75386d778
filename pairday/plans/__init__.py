"""Predefined pipelines that run against a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a job
give it a new directory under ``spark.checkpoint.dir`` and return the output written there.
"""
