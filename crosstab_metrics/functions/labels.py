"""Column expressions for parsing and normalizing series labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standalone pair of capitals, as in 'DE' and 'UK North' but not 'USA'. Boundaries are explicit
# because ``\b`` treats accents and digits such as '²' differently across regex engines.
COUNTRY_CODE = r"(?:^|[^\p{L}\p{N}_])([A-Z]{2})(?![\p{L}\p{N}_])"


def country_codes(subtype: Column) -> Column:
    """Extract the distinct country codes from a subtype, e.g. BE and NL from 'BE/NL'."""
    return F.array_distinct(F.regexp_extract_all(subtype, F.lit(COUNTRY_CODE)))


def fold_label(label: Column) -> Column:
    """Normalize a label's case and spacing."""
    single_spaced = F.regexp_replace(F.trim(label), " +", " ")
    return F.translate(F.lower(single_spaced), "ς", "σ")
