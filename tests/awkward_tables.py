"""Small input tables that conform to the schemas but cover as many edge cases as possible.

All values are synthetic, and the malformed ones are corrupted on purpose.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from rostrum.plans.deliveries.layout import HEADER

CATEGORY_VALUES = [
    "North",
    "North",
    "North",
    "north",
    "North ",
    " North",
    "",
    None,
    "\\N",
    "\\n",
    "A, B",
    "x=y",
    'Say "hi"',
    "Line\nbreak",
    "Old\r\nstyle",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f3c1",
    "#1",
]
ALTITUDES = [
    "7",
    "-7",
    "+12",
    "12.7",
    "-3.9",
    "-0.5",
    " 346 ",
    "0000000000012",
    "2147483647",
    "2147483648",
    "2147483647.9",
    "-2147483648",
    "-2147483649",
    "9" * 40,
    "1e3",
    "107 m",
    "\t5",
    "5\n",
    "- 5",
    "\u0661\u0662",
    "",
    " ",
    "\\N",
    " \\N",
    None,
]
LAP_TIMES = [
    "1:26.572",
    "0:59.999",
    "1:26.5",
    " 1:30.000 ",
    "9999:9999.9999",
    "1:75.0010",
    "1:26",
    "59.999",
    "1:26,572",
    "1:02:03.456",
    "-1:26.572",
    "1:26.57211",
    "1:26.572\n",
    "1: 26.572",
    "DNF",
    "",
    "\\N",
    None,
]
DATES = [
    "2020-07-05",
    "2020-7-5",
    " 2020-13-01 ",
    "2020-11 ",
    "2020- 7-05",
    "2020-07 -05",
    "-3-",
    "2020--05",
    "2020-1234567890-1",
    "a\nb-04-c",
    "2020/07/05",
    "12",
    "",
    "\\N",
    None,
]
DOUBLES = [0.0, -0.0, 0.1, -2.5, 1 / 3, 1e-300, 1e9, math.nan, math.inf, -math.inf]
SCORES = [
    0.0,
    -0.0,
    0.5,
    0.5,
    0.5000000000000001,
    -1e300,
    1e300,
    math.nan,
    math.inf,
    None,
]
PLACES = [None, -1, 0, 1, 2, 3, 4, 5, 20]

CSV_NUMBERS = ["1", "-5", "007", '"12"', "", '""', "\\N", '"\\N"']
CSV_EDGE_CASE_NUMBERS = [
    "2.5",
    "2.",
    "+1",
    " 1",
    "1234567890",
    "2147483648",
    "9" * 19,
    "9" * 25,
    "one",
]
CSV_TEXT = [
    "plain",
    " padded ",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "",
    "\\N",
    "back\\slash",
    "a\nb",
]
CSV_DATES = ["2020-02-29", "2021-02-28", '"2021-12-31"']
CSV_MALFORMED_FIELDS = ['un"quoted', '"open', '"a"b', ' "a"', "extra,field"]

# Timestamps around the initial load's cutoff, on and just off whole-week boundaries.
CUT_OFF = datetime(2020, 7, 1, tzinfo=timezone.utc)
TIMESTAMPS = [
    CUT_OFF + timedelta(hours=hours, microseconds=micros)
    for hours in (-336, -168, -11, 0, 13, 168)
    for micros in (-1, 0, 1)
] + [datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc)]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(num_keys: int) -> int | None:
        """Return a foreign key that is skewed towards 1 and occasionally unmatched or null."""
        return choice(
            [1, 1, 1, *range(1, num_keys + 1), *range(1, num_keys + 1), 99, None]
        )

    def make_entry_keys() -> dict:
        return {
            "race_id": random_key(6),
            "driver_id": random_key(4),
            "constructor_id": random_key(2),
        }

    def make_categories() -> dict:
        columns = ("country", "driver_nationality", "constructor_nationality")
        return {column: choice(CATEGORY_VALUES) for column in columns}

    def make_versioned_rows(id_column: str, id_limit: int, make_row) -> list[dict]:
        """Generate up to three versions of each record, some duplicated, in random order."""
        rows = []
        for record_id in range(-2, id_limit):
            for timestamp in rng.sample(TIMESTAMPS, choice([1, 1, 2, 3])):
                rows += [
                    {id_column: record_id, "published_at": timestamp, **make_row()}
                ] * choice([1, 1, 3])
        rng.shuffle(rows)
        return rows

    def make_result() -> dict:
        positions = {"grid": choice(PLACES), "race_position_order": choice(PLACES)}
        return {
            **positions,
            "points": choice(DOUBLES),
            **make_entry_keys(),
            "status_id": random_key(2),
        }

    def make_qualifying() -> dict:
        lap_times = {column: choice(LAP_TIMES) for column in ("q1", "q2", "q3")}
        return {**make_entry_keys(), "quali_position": choice(PLACES), **lap_times}

    def make_race() -> dict:
        return {
            "race_year": choice([None, 2019, 2020, 2021]),
            "race_date": choice(DATES),
        }

    def make_raw_entry() -> dict:
        sparse = {
            "fp1_time": choice(["\\N", None]),
            "driver_number": choice(["\\N", "\\n", "4", None]),
        }
        row = {
            **make_qualifying(),
            **make_result(),
            **make_race(),
            **make_categories(),
            **sparse,
            "alt": choice(ALTITUDES),
        }
        return {**row, "country": choice([row["country"]] * 9 + ["Newland"])}

    def make_archived_entry(result_id: int) -> dict:
        return {
            "result_id": result_id,
            "race_year": choice([None, *range(2010, 2022)]),
            **make_categories(),
            "grid": choice(PLACES + list(range(20))),
            "alt": choice(DOUBLES + [rng.gauss(0, 100) for _ in range(30)]),
            "q1_millsec": choice([math.nan] + [1e5 + rng.random() for _ in range(30)]),
            "race_month": choice([None, 3] + [7] * 20),
            "top_3": choice(["yes", "yes", "no", "no", "no", "no", "YES", "yes "]),
        }

    def make_csv_line(well_formed: bool) -> str | None:
        numbers = (
            CSV_NUMBERS[:6] if well_formed else CSV_NUMBERS * 6 + CSV_EDGE_CASE_NUMBERS
        )
        fields = [choice(["5", '"6"', "3000000000", choice(numbers)]), choice(numbers)]
        fields += [choice(CSV_DATES + ["2021-02-29"] * (not well_formed))]
        fields += [choice(CSV_TEXT) for _ in range(4)]
        fields += [
            choice(numbers),
            "",
            choice(CSV_TEXT),
            choice(numbers + ["-0.25"]),
            choice(numbers),
        ]
        line = ",".join(fields)
        if well_formed:
            return line
        malformed_line = ",".join(
            [*fields[:3], choice(CSV_MALFORMED_FIELDS), *fields[4:]]
        )
        edge_cases = [
            None,
            "",
            " ",
            HEADER,
            malformed_line,
            ",".join(fields[:5]),
            line + "\n",
            "," * 11,
        ]
        return choice([line, choice(edge_cases)])

    lines = []
    for index, header in enumerate(
        [HEADER, HEADER, HEADER, None, "", '"open', "a,b,c,d,e"]
    ):
        body = [
            make_csv_line(well_formed=index == 0) for _ in range(60 if index < 2 else 6)
        ]
        body += rng.sample(body, 4) + [
            '1,,,"' + 'long ""text"", ' * 20_000 + '",,,,,,,,'
        ]
        lines += [
            (f"file-{index}", 5 + offset, text)
            for offset, text in enumerate([header, *body])
        ]
    rng.shuffle(lines)

    predictions = []
    for index in range(600):
        model_name = choice(
            ["a", "a", "B", "b ", "", "\U0001f3c1", "\uff5e", "one class"]
        )
        row = {
            "prediction_id": index,
            "model_name": model_name,
            "result_id": rng.randrange(40),
            "race_id": rng.randrange(8),
            "constructor_id": random_key(2),
            "true_label": (
                0 if model_name == "one class" else choice([0, 0, 0, 1, 1, 2, None])
            ),
            "score": choice(SCORES + [rng.random() for _ in range(10)]),
            "predicted_label": (
                0 if model_name == "one class" else choice([0, 0, 0, 1, 1, -1, None])
            ),
            "scored_at": choice(TIMESTAMPS),
        }
        predictions += [row] * choice([1, 1, 1, 2])

    return {
        "circuits": [
            {"circuit_id": circuit_id, "alt": choice(ALTITUDES), **make_categories()}
            for circuit_id in (1, 2, 3)
        ],
        "constructors": [
            {"constructor_id": 1, **make_categories()},
            {"constructor_id": 2},
        ],
        "finish_statuses": [
            {"status_id": 1, "status_text": "Finished"},
            {"status_id": 2},
        ],
        "drivers": [{"driver_id": 4}]
        + [{"driver_id": driver_id, **make_categories()} for driver_id in (1, 2, 3)],
        "races": [
            {"race_id": race_id, "circuit_id": circuit_id, **make_race()}
            for race_id, circuit_id in enumerate([1, 2, 3, 1, 99, None], 1)
        ],
        "race_results": make_versioned_rows("result_id", 200, make_result),
        "qualifying": make_versioned_rows("qualify_id", 120, make_qualifying),
        "raw_entries": make_versioned_rows("result_id", 250, make_raw_entry),
        "entry_lines": [
            {
                "line_id": line_id,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (file_name, line_no, text) in enumerate(lines)
        ],
        "archived_entries": [
            make_archived_entry(result_id) for result_id in range(-5, 500)
        ],
        "prediction_log": predictions,
    }
