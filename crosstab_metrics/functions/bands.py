"""Order-preserving bucketing of numeric values, for bounded-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 16
NUM_SLICES = 4096

# Exceeds the magnitude of the natural logarithm of every finite double.
_LOG_BOUND = 750


def band_of(value: Column) -> Column:
    """Return the log-scale band index, which is monotonically non-decreasing in ``value``.

    Each band is about 4% wide and zero has its own. Fewer than 70,000 bands cover all doubles.
    """
    magnitude = F.least(F.log(F.abs(value)), F.lit(_LOG_BOUND)) + _LOG_BOUND
    return (F.signum(value) * magnitude * (BANDS_PER_DOUBLING / math.log(2))).cast(
        "int"
    )


def slice_index(value: Column, low: Column, high: Column) -> Column:
    """Return the value's slice among ``NUM_SLICES`` equal-width slices from ``low`` to ``high``.

    Each pass resolves 12 bits, so five passes narrow any band down to single values.
    """
    return F.floor(F.try_divide(value - low, high - low) * NUM_SLICES)
