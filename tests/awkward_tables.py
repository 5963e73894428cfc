"""Small test datasets covering edge cases: nulls, duplicates, ties, skewed keys and malformed files.

All content, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import TABLE_SCHEMAS, make_arrow_table

SEGMENTS = ["Retail"] * 6 + [
    "retail ",
    'Studio "A", B',
    "ΟΔΟΣ",
    "οδοσ",
    "",
    "NA",
    "A -",
    None,
]
SEGMENTS += ["#back\\slash\\"]
PERIODS = ["1 Month"] * 3 + [" 1  month", "12 Months", "- B", "", None]
TYPES = ["Market"] * 3 + [
    "Emerging Markets",
    "market",
    "Country",
    "null",
    "two\nlines",
    None,
]
SUBTYPES = ["DE"] * 3 + [
    "DE ",
    "BE/NL",
    "DE-DE",
    "NA",
    "USA",
    "ÄDE",
    "𝐀DE",
    "Total",
    "",
    None,
]

VALID_DATES = [
    "2016-01-01",
    " 2015-12-31 23:59:59 ",
    "2016-10-16T00:30:00",
    "2/3/2016",
    "4/4/2016",
    "13/02/2016",
    "29-fEb-16",
    "1-Mar-2017",
    '"2016-05-01"',
    "",
    "NA",
]
VALID_AMOUNTS = [
    "1.50",
    "20",
    "-3",
    "0",
    " 7.25 ",
    "1e3",
    "+.5",
    "5.",
    '"8.5"',
    "",
    "N/A",
    '""',
]
INVALID_DATES = [
    "Total",
    "2016-02-30",
    "2016-1-1",
    "31/31/2016",
    " ",
    "2016-01-01 24:00:00",
]
INVALID_AMOUNTS = ['"1,234"', "-", "12d", "1e999", " ", " NA", "٣", "Infinity"]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    lines, files = _generate_exports(rng)
    return {
        "billing_facts": facts,
        "fact_corrections": _generate_corrections(rng, facts),
        "export_lines": lines,
        "export_files": files,
    }


def _generate_facts(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        labels = [
            rng.choice(options) for options in (SEGMENTS, PERIODS, TYPES, SUBTYPES)
        ]
        source_id = rng.choice([1, 2, -3])
        if rng.random() < 1 / 3:
            source_id = 1
            labels = ["Retail", "1 Month", "Market", "DE"]
        fact_date = datetime(
            rng.choice([2014, 2015, 2016, 2018]), rng.randint(1, 12), 1
        )
        value = rng.choice(
            [0.0, -0.0, -20.0, 1e3] + [round(rng.lognormvariate(5, 2), 2)] * 8
        )
        loaded_at = fact_date + timedelta(days=rng.choice([5, 40, 70, 400]))
        rows.append(
            (
                source_id,
                None if rng.random() < 0.1 else fact_date,
                *labels,
                value,
                loaded_at,
            )
        )
    small_segments = {
        "One": [1.0],
        "Two": [1.0, 2.0],
        "Band edges": [0.5, 1.0, 2.0, -5.0, 999.9999999999999, 1000.0, 4999.99, 5e6],
        "Flat": [0.1] * 13,
        "Narrow": [1_250_000 + step / 4 for step in range(15)],
    }
    for segment, values in small_segments.items():
        for month_offset, value in enumerate(values):
            fact_date = datetime(2016, 1, 1) + timedelta(days=31 * month_offset)
            rows.append((2, fact_date, segment, None, None, None, value, fact_date))
    return rows + rng.sample(rows, 60)


def _generate_corrections(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    cell_keys = [row[:6] for row in rng.sample(facts, 40)]
    cell_keys += [(9, None, None, None, None, "ZZ")]
    cell_keys += [(9, datetime(2017, 1, 1), "New", "P", "Market", "FR")]
    cell_keys += [(1, datetime(2016, 3, 1), "Retail", "1 Month", "Market", "DE")] * 20
    rows = [
        (
            correction_id,
            *rng.choice(cell_keys),
            rng.choice([None, float("nan"), 0.0, -5.0, 17.5, 250.25, 1e6]),
            datetime(rng.choice([2013, 2016, 2016, 2021]), rng.choice([1, 12]), 31),
        )
        for correction_id in range(120)
    ]
    return rows + rng.sample(rows, 25)


def _generate_exports(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    exports = {
        export_id: _generate_export_lines(rng, rng.randint(1, 6))
        for export_id in range(-2, 40)
    }
    exports[40] = _generate_export_lines(rng, 150, faulty=False)
    exports[41] = ["another,preamble" + "," * 9, *exports[40][1:]]
    exports[42], exports[43], exports[44] = exports[5], ["", " \t"], ["narrow"] * 9
    exports[45] = [""]
    exports.update(
        {50 + num_lines: exports[40][:num_lines] for num_lines in range(1, 9)}
    )

    line_rows = []
    for export_id, lines in exports.items():
        line_no = rng.choice([-7, 0, 10**12])
        for line in lines:
            for output_line in [rng.choice(["", " \t"])] * (rng.random() < 0.1) + [
                line
            ]:
                line_no += rng.choice([1, 1, 1, 9])
                line_rows.append((export_id, line_no, output_line))
    rng.shuffle(line_rows)

    delivered_ids = [export_id for export_id in exports if export_id not in (3, 45)] + [
        99
    ]
    file_rows = [
        (
            export_id,
            rng.choice([1, 1, 2]),
            rng.choice(["a.csv", "a.csv", "A.csv "]),
            datetime(2019, rng.randint(1, 6), 1),
        )
        for export_id in delivered_ids
    ]
    return line_rows, file_rows


def _generate_export_lines(
    rng: random.Random, num_rows: int, faulty: bool | None = None
) -> list[str]:
    num_series = rng.randint(2, 6)
    faulty = rng.random() < 0.35 if faulty is None else faulty

    def generate_line(
        prefix: str, valid_values: list[str], invalid_values: list[str]
    ) -> str:
        cells = [
            rng.choice(valid_values * 6 + invalid_values * faulty)
            for _ in range(num_series)
        ]
        num_cells = rng.choice([num_series] * 5 + [num_series - 1, 0])
        extra_cells = rng.choice([[]] * 12 + [[""], ["x"]] * faulty)
        return ",".join([prefix, *cells[:num_cells], *extra_cells])

    labels = ["A - P1", "A - P2", '"B, ""C"" - P1"', "A - - P", " - ", "Bare", "NA", ""]
    header_lines = [
        '"Title, ""quoted"""' + "," * (num_series + 1),
        "Unit: EUR",
        ",",
        "x,y,1",
        ",,A - P1,"
        + ",".join(rng.choices(labels + ["A - B - C"] * faulty, k=num_series - 1)),
        generate_line("Market,Market", ["", "", "NA", "Market", "Country"], []),
        generate_line(
            "Date,ZZ", ["DE", "DE", "FR", "NA", "Total", '"Nordics (SE, NO)"'], []
        ),
    ]
    dates = VALID_DATES * 3 + ["12/31/2016"] * (num_rows < 10) + INVALID_DATES * faulty
    remarks = ["", "see note", '"a, ""b"""']
    data_lines = [
        generate_line(
            f"{rng.choice(dates)},{rng.choice(remarks)}", VALID_AMOUNTS, INVALID_AMOUNTS
        )
        for _ in range(num_rows)
    ]
    return header_lines + data_lines
