"""Column expressions for rounding, formatting and comparing monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for comparing amounts. Smaller differences are floating-point noise.
HALF_CENT = 0.005


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` to two decimals, with ties away from zero. Never returns negative zero."""
    return F.round(amount, 2)


def euro_display(amount: Column) -> Column:
    """Format ``amount`` in euros, e.g. '€ 1,234.50' or '€ -3.00'."""
    return F.concat(F.lit("€ "), F.format_number(round_to_cents(amount), 2))


def amounts_differ(amount: Column, other: Column) -> Column:
    """Check whether two amounts differ by more than half a cent."""
    return F.abs(amount - other) > HALF_CENT


def safe_ratio(amount: Column, base: Column) -> Column:
    """Return ``amount / base``, or null unless ``base`` exceeds half a cent."""
    return F.when(base > HALF_CENT, amount / base)
