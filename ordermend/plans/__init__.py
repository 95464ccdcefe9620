"""Whole jobs: each reads its input tables from a folder, wires the operators together and,
where the job publishes something, writes it to the versioned table store.

Every job function takes ``(spark, data_dir)`` plus optional keyword settings and returns a
DataFrame, so the same function serves a scheduler, a notebook and the tests.
"""
