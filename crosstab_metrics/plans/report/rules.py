"""Business rules that determine which facts are included in the report totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.functions.labels import COUNTRY_CODE


@dataclass(frozen=True)
class Rules:
    """Filter predicates for the country and period totals.

    If ``country_pattern`` matches anywhere in a subtype, the whole subtype is used as the country.
    Period totals include facts dated on or after ``since`` whose type contains ``market_text``
    (case-sensitive).
    """

    country_pattern: str = COUNTRY_CODE
    market_text: str = "Market"
    since: str = "2016-01-01"

    def is_country(self) -> Column:
        return F.col("subtype").rlike(self.country_pattern)

    def is_market(self) -> Column:
        return F.col("type").contains(self.market_text)

    def is_recent(self) -> Column:
        return F.col("date") >= F.lit(self.since).cast("timestamp_ntz")

    def counts_for_period(self) -> Column:
        return self.is_market() & self.is_recent() & F.col("period").isNotNull()

    def counts_for_a_total(self) -> Column:
        return self.counts_for_period() | self.is_country()


STANDARD_RULES = Rules()
