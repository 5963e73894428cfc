"""Small synthetic exports and their expected results."""

from __future__ import annotations

GOLDEN_EXPORT = """\
Billing export,,,,,,,
Unit: EUR,,,,,,,
,,,,,,,
Synthetic fixture,,,,,,,
,,Retail - Monthly,Retail - Monthly,Retail - Annual,Cloud - Monthly,Cloud - Annual,Support - Annual
,Ignored,Market,,Country,,Emerging Markets,market
Date,ZZ,Total,DE,FR,DE,UK North,USA
2015-12-31,999,100,10,1,7,,5
2016-01-01,999,200,20,2,,40,5
2016-02-01,999,300,,4,-3,50,5
2016-03-01,999,N/A,30.5,8,0,60,5
"""
GOLDEN_COUNTRIES = [
    ("DE", 64.5, "€ 64.50"),
    ("FR", 15, "€ 15.00"),
    ("UK North", 150, "€ 150.00"),
]
GOLDEN_PERIODS = [("Annual", 150, "€ 150.00"), ("Monthly", 550.5, "€ 550.50")]
GOLDEN_SEGMENTS = [
    ("Cloud", 6, 25.666667, -3, 1.75, 23.5, 47.5, 60)
    + (11.262524, 761.066667, 27.587437, 0.155081, -2.60869),
    ("Retail", 10, 67.55, 1, 5, 15, 82.625, 300)
    + (32.640334, 10653.913889, 103.217798, 1.708147, 2.031786),
    ("Support", 4, 5, 5, 5, 5, 5, 5, 0, 0, 0, 0, 0),
]

# Column 2 starts with a blank Type, column 3 has a Type but no amounts, column 4 has no period and
# the subtype NA, and column 5 has no label. One date is duplicated and one is missing.
EXPORT_WITH_BLANKS = """\
Edge cases,,,,,
,,,,,
,,,,,
,,,,,
,,A - P1,A - P2,B,
,,,Country,,Market
,,DE,FR,NA,IT
2016-01-01,,1,,10,100
2016-01-01,,2,,20,200
,,4,,40,400
"""


def make_export(
    *body: str,
    labels: str = "A - P,A - P",
    types: str = "Market,",
    subtypes: str = "DE,FR",
) -> str:
    """Build a CSV export with the given body records and one series per entry in ``subtypes``."""
    title = "Title," + "," * len(subtypes.split(","))
    return "\n".join(
        [title, "b", "c", "d", f",,{labels}", f",,{types}", f",,{subtypes}", *body]
    )
