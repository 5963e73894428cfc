"""Incrementally update stored tables as exports, loads and corrections arrive.

Each job writes to a ``Store`` and commits once, so it is safe to interrupt at any point and rerun.
"""
