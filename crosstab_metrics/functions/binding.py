"""Helpers to evaluate an expensive expression once, where Spark would inline it at every use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns in a ``select``, evaluating the struct only once."""
    return F.inline_outer(F.array(struct))
