"""Generators for test tables with far more edge cases than real data.

All values, including phone numbers and corrupted files, are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from riskframe import schemas
from tests.support import append_parquet_file

TABLE_SCHEMAS = {
    "bike_trips": schemas.BIKE_TRIPS,
    "bureau_reports": schemas.BUREAU_REPORTS,
    "bureau_files": schemas.DELIVERED_FILES,
    "loan_history": schemas.LOAN_HISTORY,
    "loan_applications": schemas.LOAN_APPLICATIONS,
    "loan_outcomes": schemas.LOAN_OUTCOMES,
    "training_files": schemas.DELIVERED_FILES,
    "scoring_files": schemas.DELIVERED_FILES,
}

# Large enough that consecutive ids are indistinguishable when cast to double.
FIRST_ID = 2**60 + 1

NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "None",
    "nan",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    "x.y/`z`",
]
NAMES += [
    'say "hi", twice',
    "back\\slash",
    "#first",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "\ttab",
]
INTEGERS = [None, "0", "1", "2", "3", "7", "+4", "-1", " 5\t", "007", "2147483647"] * 6
INTEGERS += [
    "",
    "-",
    "2.0",
    "1e1",
    "2147483648",
    "\u0663",
    "3\n",
    "\x1c3",
    "\u00a03",
    "1 2",
]
DECIMALS = [
    None,
    "0",
    "12",
    "$1,250.50",
    "$-1,250.50",
    "1.2E4",
    " 7.25 ",
    ".5",
    "5.",
    "-0.0",
    "1,2,$3",
]
DECIMALS += [
    "",
    "-",
    ".",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "(250.00)",
    "€5",
    "1_000",
]
DATES = [
    None,
    "01/02/2024",
    "1/2/2024",
    "31/01/2024",
    "02/02/2024",
    "29/02/2020",
    "12/03/2023",
    "05/02/1984",
] * 2
DATES += [
    "01/01/1677",
    "31/12/2262",
    "31/12/1676",
    "01/01/2263",
    "01/01/0001",
    "29/02/2021",
    "00/01/2020",
]
DATES += [
    "1/13/2020",
    " 01/02/2020",
    "01/02/2020\n",
    "2020-02-01",
    "01/02/20",
    "001/02/2020",
    "",
]
TIMES = [
    "0:0:0",
    "02:30:00",
    "11:59:59",
    "12:00:00",
    "12:00:01",
    "23:59:59",
    "24:00:00",
    "1:60:0",
    "1:2:60",
    "12:00",
]
PERIODS = [
    None,
    "20230801",
    "20230802",
    "20230228",
    "20240315",
    "16770101",
    "22630101",
    "20230231",
    "202308",
    "",
]
DURATIONS = [
    None,
    "0 months",
    "1 month",
    "8 months",
    "3 years",
    "12 years",
    "1 year 6 months",
    " 4  years ",
    "18",
]
DURATIONS += [
    "2.5 years",
    "3 Years",
    "5years",
    "-2 years",
    "+7\tmonths",
    "2147483647 years",
    "2147483648 months",
    "",
]
AMOUNTS = [None, math.nan, 0.0, -0.0, 1.0, -1.0, 2.5, 100.0, -1e-6, 1e12]
# Boundary cases around midnight, month end and both New York daylight saving transitions.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 8, 31, 23, 59, 59, 999_999),
    datetime(2023, 9, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1, 12),
    datetime(2024, 2, 1, 11, 59, 59, 999_999),
]


def _random_report_value(rng: random.Random, field: str) -> str | None:
    if field.startswith("noof") or field in ("guarantorssecured", "dependants"):
        return rng.choice(INTEGERS)
    if field == "daterequested":
        return (day := rng.choice(DATES)) and f"{day} {rng.choice(TIMES)}"
    if field.endswith("date"):
        return rng.choice(DATES)
    if field in (*schemas.PHONE_FIELDS, "cellularno"):
        return rng.choice(
            [None, "XXX", "xxx", "", "ask"] * 6
            + ["555"]
            + [f"+999{rng.randrange(150)}"] * 4
        )
    choices = {
        "periodnum": PERIODS,
        "monthsinarrears": DECIMALS,
        "currentbalanceamt": DECIMALS,
        "loanduration": DECIMALS,
        "accountstatus": [None, "Open", "Closed", "open", "Open "],
        "performancestatus": [None, "Performing", "Lost"],
        "occupation": [*NAMES, "PUBLIC SERVANTS", "public servants"],
        "enquiryreason": [
            None,
            "Credit scoring of an application",
            "credit scoring",
            "consent",
            "Consent",
        ],
    }
    return rng.choice(choices.get(field, NAMES))


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def random_report_data(rng: random.Random) -> dict | None:
    def generate_record(section: str) -> dict | None:
        return _maybe_null(
            rng,
            {
                field: _random_report_value(rng, field)
                for field in schemas.REPORT_SECTIONS[section]
            },
        )

    def generate_section(section: str) -> object:
        if section in schemas.HISTORY_SECTIONS:
            return _maybe_null(
                rng,
                [generate_record(section) for _ in range(rng.choice([0, 1, 2, 3, 6]))],
            )
        return generate_record(section)

    sections = {
        section: generate_section(section) for section in schemas.REPORT_SECTIONS
    }
    return _maybe_null(rng, {schemas.REPORT_ROOT: _maybe_null(rng, sections)})


def bureau_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "report_id": FIRST_ID + i,
            "application_id": _maybe_null(
                rng, FIRST_ID + rng.choice([0, rng.randrange(600), rng.randrange(600)])
            ),
            "pulled_at": rng.choice(TIMESTAMPS),
            "data": random_report_data(rng),
        }
        for i in range(400)
    ]


def random_raw_report(rng: random.Random) -> dict:
    data = random_report_data(rng)
    sections = (data or {}).get(schemas.REPORT_ROOT) or {}
    for name, value in list(sections.items()):
        first_record = value[0] if isinstance(value, list) and value else value
        sections[name] = rng.choice(
            [value] * 6
            + [first_record, [first_record], {}, {"other": 1}, "[{}]", 7, [1, "x"]]
        )
    if isinstance(sections.get("guarantorcount"), dict):
        sections["guarantorcount"] = {
            "guarantorssecured": rng.choice([2, -3, 2.5, True]),
            "GuarantorsSecured": "9",
        }
    report = {
        "data": data,
        "application_id": rng.choice([FIRST_ID, 7, -7, None, "7", 7.0, True, 2**63]),
        "other": [1],
    }
    return {key: value for key, value in report.items() if rng.random() < 0.95}


def bureau_files(rng: random.Random) -> list[dict]:
    documents = [
        rng.choice([random_raw_report(rng), [random_raw_report(rng) for _ in range(4)]])
        for _ in range(60)
    ]
    bodies = [
        json.dumps(doc, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5)
        for doc in documents
    ]
    valid_json = bodies[0]
    bodies += [
        valid_json,
        f" \n{valid_json}\r\n",
        valid_json[:-5],
        valid_json + " x",
        valid_json + valid_json,
        valid_json + "]",
        f"{valid_json},{valid_json}",
    ]
    bodies += [
        None,
        "",
        " \n\t",
        "[]",
        "{}",
        "[{}]",
        "null",
        "12",
        '"{}"',
        '["{}"]',
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
    ]
    bodies += [
        "{'data': 1}",
        '{"data": 1,}',
        "<html>Try again later</html>",
        '{"application_id": 01}',
    ]
    json_template = '{"note": "a \\" b: 1.50", "data": {"consumerfullcredit": {"deliquencyinformation": %s}}}'
    bodies.append(
        json_template
        % '{"monthsinarrears": 1.50, "periodnum":1e3, "subscribername" : "c: 2.50\\\\"}'
    )
    bodies.append(
        json_template % f'{{"monthsinarrears": 12500000.0, "periodnum": {10**45}}}'
    )
    return _to_file_rows(bodies)


def _to_file_rows(bodies: list[str | None]) -> list[dict]:
    return [
        {"file_id": FIRST_ID + i, "file_name": f"file-{i % 7}", "body": body}
        for i, body in enumerate(bodies)
    ]


def _random_loan(rng: random.Random, label: int | None = None) -> dict:
    loan = {name: rng.choice(NAMES) for name in schemas.TEXT_FEATURES}
    loan |= {
        name: rng.choice([None, 0, 1, 2, 3, 4, -1, 24])
        for name in schemas.NUMERIC_FEATURES
    }
    loan |= {
        name: rng.choice(AMOUNTS) for name in ("checking_balance", "savings_balance")
    }
    loan |= {
        "amount": rng.choice(
            [*AMOUNTS, rng.random(), rng.random(), rng.random(), math.inf]
        ),
        "employment_length": rng.choice(DURATIONS),
        "residence_history": rng.choice(
            [*DURATIONS, f"{rng.randrange(-50, 300)} months"]
        ),
        "installment_plan": rng.choice(
            [None, "bank", "stores", "none", "None", "Bank", "none "]
        ),
        "foreign_worker": rng.choice([None, "yes", "no", "Yes"]),
        "purpose": rng.choice([*NAMES, f"rare {rng.randrange(40)}"]),
        "gender": None,
        # Each of these features is always null for one label class.
        "dependents": None if label == 1 else rng.randrange(4),
        "housing": None if label == 0 else rng.choice(NAMES),
    }
    if label == 1:
        often_null_features = (
            "age",
            "checking_balance",
            "telephone",
            "employment_length",
        )
        loan |= {name: None for name in often_null_features if rng.random() < 0.4}
    return loan


def loan_history(rng: random.Random) -> list[dict]:
    labels = rng.choices([0, 1, None, 2], [12, 6, 1, 1], k=300)
    return [
        {"application_id": FIRST_ID + i, **_random_loan(rng, label), "defaulted": label}
        for i, label in enumerate(labels)
    ]


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates, repeat the first row to fill about a third of the table, and shuffle."""
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) * 3 // 5)
    return rng.sample(rows, len(rows))


def loan_applications(rng: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": FIRST_ID + i,
            **_random_loan(rng),
            "gender": rng.choice(NAMES),
            "submitted_at": rng.choice(TIMESTAMPS),
        }
        for i in range(290, 490)
    ]
    return _add_skewed_duplicates(rng, rows)


def loan_outcomes(rng: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": FIRST_ID + rng.randrange(280, 520),
            "defaulted": rng.choice([0, 0, 1, 1, None, 2]),
            "reported_at": rng.choice(TIMESTAMPS),
        }
        for _ in range(600)
    ]
    return _add_skewed_duplicates(rng, rows)


def csv_files(rng: random.Random) -> list[dict]:
    numbers = [
        "24.0",
        "33.5",
        "2.4e1",
        " 7 ",
        "1,250.00",
        "n/a",
        "NULL",
        "1e999",
        "1e-999",
        "0.0",
        "-1.#IND",
        "ten",
    ]
    ids = [str(FIRST_ID), f"{FIRST_ID}.0", str(2**63), "7", "", "NA"]
    bodies = []
    for _ in range(30):
        columns = [
            "application_id",
            "default",
            *schemas.LOAN_FEATURES,
            "",
            "Unnamed: 0",
            "Age",
            "note, long",
        ]
        header = [
            name for name in rng.sample(columns, len(columns)) if rng.random() < 0.9
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(rng.choice([0, 3, 25])):
            loan = _random_loan(rng) | {
                name: rng.choice(numbers)
                for name in rng.sample(schemas.NUMERIC_FEATURES, 2)
            }
            loan |= {
                "application_id": rng.choice(ids),
                "default": rng.choice(["0", "1", "1.0", " 0", "2", "", "yes"]),
            }
            values = [
                "" if loan.get(name) is None else str(loan[name]) for name in header
            ]
            fields = [value.replace("\n", " ").replace("\r", " ") for value in values]
            writer.writerow(
                rng.choice(
                    [fields] * 8 + [fields[:5], [*fields, ""], [*fields, "extra"]]
                )
            )
        bodies.append(buffer.getvalue())
    bodies += [
        bodies[0],
        "\n\n" + bodies[1],
        bodies[2].replace(",", ";"),
        None,
        "",
        " \r\n",
    ]
    bodies.append(
        'application_id,default,job,purpose\n1,1,a"b,"c"d\n2,0,"never closed,x\n3,1,"",""""\n \n4,1'
    )
    return _to_file_rows(bodies)


def bike_trips(rng: random.Random) -> list[dict]:
    end_station_ids = [
        "1",
        "2",
        "3",
        "4",
        " 2 ",
        "02",
        "+3",
        "-3",
        "9\n",
        str(2**63 - 1),
    ] * 2
    end_station_ids += [None, "", "2.0", "2 2", "depot", str(2**63), "\u0662", "\x002"]
    rows = [
        {
            "trip_id": FIRST_ID + i,
            "start_time": _maybe_null(
                rng, rng.choice(TIMESTAMPS) + timedelta(days=rng.randrange(3))
            ),
            "duration_minutes": rng.choice(
                [None, -5, 0, 1, 7, 7, 7, 30, 2**40, rng.randrange(100)]
            ),
            "start_station_id": rng.choice([None, 1, 1, 1, 2, 3, rng.randrange(100)]),
            "end_station_id": rng.choice(end_station_ids),
            "end_station_name": rng.choice(
                [None, "Missing", "Stolen", "missing", "Stolen ", "", *["Park"] * 12]
            ),
            "bike_code": rng.choice(NAMES),
            "loaded_at": rng.choice(TIMESTAMPS),
        }
        for i in range(600)
    ]
    rows[0] |= {
        "duration_minutes": 2**40,
        "start_station_id": 1,
        "end_station_id": "2",
        "end_station_name": "Park",
    }
    return _add_skewed_duplicates(rng, rows)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    generators = {
        "bike_trips": bike_trips,
        "bureau_reports": bureau_reports,
        "bureau_files": bureau_files,
        "loan_history": loan_history,
        "loan_applications": loan_applications,
        "loan_outcomes": loan_outcomes,
        "training_files": csv_files,
        "scoring_files": csv_files,
    }
    for name, generate_rows in generators.items():
        rows = generate_rows(rng)
        for part in range(4):
            append_parquet_file(
                output_dir / f"{name}.parquet", rows[part::4], TABLE_SCHEMAS[name]
            )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        append_parquet_file(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)
