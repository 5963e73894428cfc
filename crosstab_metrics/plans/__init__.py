"""Batch jobs, grouped by subject area.

Each subpackage has modules of DataFrame transformations, a ``queries`` module that runs them on
a directory of Parquet tables, and an ``sql`` directory with equivalent plain SQL queries used
by the tests.
"""
