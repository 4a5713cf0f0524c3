"""Batch jobs and reports.

A public function whose first arguments are ``(spark, data_dir)`` is a job: it reads its input tables from
that directory and returns its result. The logic is implemented in the accompanying DataFrame transformations.
"""
