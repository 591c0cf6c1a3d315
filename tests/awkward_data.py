"""Edge-case test tables. All values are synthetic, and the malformed lines and documents are intentional."""

import json
import math
import random
from datetime import date

from clientela import schema
from tests.builders import HEADER, csv_line, customer, file_lines, update

TEXTS = [
    "",
    " ",
    "NA",
    "null",
    " PhD",
    "phd ",
    "Graduação",
    "Graduac\u0327a\u0303o",
    "😀",
    "\uffee",
]
TEXTS += ["a,b", 'say "hi"', '"']
TEXTS += [
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#note",
    "Outros",
    "VIÚVO",
    "Married ",
    "long " * 600,
]

EDGE_VALUES = {
    "year_birth": [
        0,
        85,
        -5,
        1890,
        1891,
        1920,
        1921,
        1940,
        1941,
        1960,
        1961,
        1980,
        1981,
        1996,
        1997,
        9999,
    ],
    "education": [
        "Master",
        "Mestrado",
        "Basic",
        "2n Cycle",
        "PhD",
        "graduation",
        *TEXTS,
    ],
    "marital_status": [
        "Together",
        "Married",
        "Casado",
        "Divorced",
        "Widow",
        "Alone",
        "Sozinho",
        "YOLO",
        *TEXTS,
    ],
    "income": [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        -1.0,
        0.1,
        1000.0,
        1000.01,
        19999.99,
        20000.0,
        40000.0,
    ]
    + [60000.0, 80000.0, 99999.99, 100000.0, 1e10],
    "dt_customer": [
        date(1970, 1, 1),
        date(2011, 12, 31),
        date(2012, 1, 1),
        date(2012, 3, 31),
        date(2012, 4, 1),
    ]
    + [date(2013, 3, 28), date(2013, 3, 27), date(2013, 12, 31), date(2014, 1, 1)]
    + [date(2014, 12, 31), date(2015, 1, 1)],
    **dict.fromkeys(
        ("recency", *schema.AMOUNT_COLUMNS),
        [-(2**31), -140, 0, 99, 100, 2500, 2**31 - 1],
    ),
    **dict.fromkeys(
        ("kidhome", "teenhome", *schema.ACTIVITY_COLUMNS),
        [-1, 1, 10, 11, 13, 2**15 - 1],
    ),
    **dict.fromkeys(
        ("complain", *schema.CAMPAIGN_COLUMNS), [1, 1, 1, 2, -1, 2**15 - 1]
    ),
}

CSV_VALUES = {
    "id": [
        "",
        "NA",
        "9223372036854775807",
        "9223372036854775808",
        "C-1",
        '"7"',
        "ID",
        "+007",
    ],
    "kidhome": [
        "32767",
        "32768",
        "-32768",
        " 1 ",
        "\t1",
        "1.0",
        "1e2",
        "+",
        "-",
        " ",
        "1 1",
        "١",
        '""',
        '"NA"',
        " NA",
    ],
    "mntwines": [
        "2147483647",
        "2147483648",
        "0000000000012",
        "0x1",
        "1_0",
        "#N/A N/A",
        "-1.#QNAN",
        "-nan",
        "-NA",
    ],
    "income": [
        "1.5",
        " -2.25 ",
        "+3",
        "-0",
        "1.",
        ".5",
        "1e3",
        "inf",
        "Infinity",
        "NaN",
        '"1,5"',
    ]
    + ["9" * 45, "16777217", "1f"],
    "dt_customer": [
        "29-02-2012",
        "29-02-2013",
        "31-04-2013",
        "1-1-2013",
        "2013-01-01",
        " 01-01-2013",
        "01-13-2013",
    ]
    + [
        "00-01-2013",
        "01-01-0000",
        "10-10-1582",
        "01-01-0001",
        "31-12-9999",
        "N/A",
        '"30-06-2014"',
    ],
    "education": ['"a,b"', '"say ""hi"""', '""""', '""', " PhD ", "None", "none"]
    + ["back\\", '"back\\"', "Graduação", "😀"]
    + [
        '"open',
        'in"side',
        '"closed"x',
        ' "padded"',
        "x" * 5000,
        '"' + 'y""' * 3000 + '"',
        '"cr\rinside"',
    ],
    "response": ["", "1,", '"1', '"1"', "null"],
}

JSON_VALUES = {
    "ID": [
        "null",
        '"5"',
        "5.0",
        "5e0",
        "9223372036854775807",
        "9223372036854775808",
        "true",
        "[5]",
    ],
    "Kidhome": ["32767", "32768", "-32768", '{"$numberInt":"1"}'],
    "Income": [
        "50000",
        "5e4",
        "0.1",
        "16777217",
        '"50000"',
        '"NaN"',
        '{"$numberDouble":"NaN"}',
        "null",
        "false",
    ],
    "Education": [
        '""',
        '" PhD "',
        '"a\\"b\\" c"',
        '"back\\\\"',
        '"\\u0022 \\u00e3\\n"',
        '"true"',
    ]
    + ['"{"', "7", '["PhD"]', "{}"],
    "Dt_Customer": [
        '"2013-04-25"',
        '"2013-04-25 noon"',
        '"2013-02-30"',
        '"2013-4-5"',
        '"25-04-2013"',
    ]
    + [
        '{"$date":1366848000}',
        '{"$date":{"$numberLong":"1"}}',
        '{"x":1,"$date":"2012-02-29T23:00:00-05:00"}',
    ]
    + ['["2013-04-25"]', '"0000-01-01"'],
    "income": ["1"],
    " Income ": ["1"],
    'odd"name.x': ['{"Income":1,"Income":2}'],
}

NON_OBJECT_JSON = ["", "null", "5", '"text"', '[{"ID":1}]', '{"ID":1']
NON_OBJECT_JSON += ['{"ID":1} x', '{"ID":1}]', '{"ID":1}{"ID":2}', "{'ID':1}"]


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    customers = _make_customers(rng)
    return {
        "campaign_customers": customers,
        "customer_updates": _make_updates(rng, customers),
        "campaign_file_lines": _make_lines(),
        "raw_collection": _make_documents(),
        "value_translations": _rows(
            "entry_id field_name source_text target_text",
            ("education", " PHD", "Doutorado"),
            ("education", "phd", "Doutor"),
            ("education", "phd", None),
            ("education", None, "Nada"),
            ("education", "", "Vazio"),
            ("education", "Graduation", "Master"),
            ("education", "Master", "Mestrado"),
            ("marital_status", "viúvo", " Viuvo "),
            ("marital_status", "Married", "Casado"),
            ("Marital_Status", "Single", "Solteiro"),
        ),
        "band_rules": _rows(
            "rule_id scheme_name measure_name lower_bound upper_bound band_label",
            ("open", "income", None, None, "everyone"),
            ("open", "income", -math.inf, math.inf, "below infinity"),
            ("open", "income", math.inf, None, "infinite"),
            ("edges", "income", 0.0, 1000.01, None),
            ("edges", "income", -1.0, -0.0, "negative"),
            ("edges", "income", 50000.0, 50000.0, "empty"),
            ("edges", "year_birth", 1960.5, 1970.5, "sixties"),
            ("edges", "recency", None, 30.0, "recent"),
            ("edges", "total_spend", 60.0, None, "spender"),
            ("edges", "total_spend", 60.0, None, "spender"),
            ("faulty", "income", 80000.0, 100.0, "reversed"),
            ("faulty", "income", math.nan, None, "no start"),
            ("faulty", "income", None, math.nan, "no end"),
            ("faulty", "Income", None, None, "unknown"),
        ),
    }


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(columns.split(), (row_id, *row))) for row_id, row in enumerate(rows)
    ]


def _sample_edge_values(rng: random.Random, n_columns: int) -> dict:
    return {
        name: rng.choice(EDGE_VALUES[name])
        for name in rng.sample(sorted(EDGE_VALUES), n_columns)
    }


def _make_customers(rng: random.Random) -> list[dict]:
    single_overrides = [
        {name: value}
        for name in schema.CUSTOMERS_SCHEMA.names
        for value in [None, *EDGE_VALUES.get(name, [])]
    ]
    multi_overrides = [_sample_edge_values(rng, rng.randint(2, 20)) for _ in range(300)]
    rows = [
        customer(2**33 + i, **overrides)
        for i, overrides in enumerate(single_overrides + multi_overrides)
    ]
    rows += [
        customer(5000 + i, income=None, **{name: None})
        for i, name in enumerate(schema.CATEGORY_COLUMNS)
    ]
    rows += [
        customer(6000 + i, **_sample_edge_values(rng, 12) | {"income": math.nan})
        for i in range(60)
    ]
    rows += [
        row
        | {"id": rng.randrange(-20, 100), **_sample_edge_values(rng, rng.randint(0, 2))}
        for row in rows[::4]
    ]
    rows += [customer(1000)] * 300 + [customer(10_000 + i) for i in range(150)]
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random, customers: list[dict]) -> list[dict]:
    records = [
        {"id": 1000, "income": rng.choice([1.0] * 8 + [math.nan, None])}
        for _ in range(120)
    ]
    records += [
        {"id": 2000, "education": None, "marital_status": None, "income": None}
    ] * 120
    for row in rng.sample(customers, 200):
        ids = [row["id"], rng.randrange(80, 140), rng.randrange(10**6), None]
        records.append(row | {"id": rng.choice(ids)})
    update_ids = rng.sample(range(10_000), len(records))
    delays = [-0.5, 0, 0, 1, 1.00001, 45]
    rows = [
        update(update_id, None, rng.randrange(140) / 2, rng.choice(delays), **row)
        for update_id, row in zip(update_ids, records)
    ]
    rows += rows[::9] + [rows[-1]] * 100
    rng.shuffle(rows)
    return rows


def _make_lines() -> list[dict]:
    cases = [{name: text} for name, texts in CSV_VALUES.items() for text in texts]
    dirty_lines = [csv_line(i, **overrides) for i, overrides in enumerate(cases)]
    malformed_lines = ["", "   ", "\t", HEADER, "1,2,3", "," * 28, "," * 29, '"']
    return [
        *file_lines("dirty.csv", ["\ufeff" + HEADER, *dirty_lines, *malformed_lines]),
        *file_lines(
            "março 100%+ a=b/c.csv", [HEADER, *[csv_line(1000)] * 60, *dirty_lines[:5]]
        ),
        *file_lines("顧客データ?" * 9 + ".csv.gz", [HEADER, csv_line(499)]),
        *file_lines("_only_header.csv", [HEADER]),
        *file_lines("007", [csv_line(500), csv_line(501)]),
        *file_lines("", ["", csv_line(502)]),
        *file_lines("gaps.csv", [HEADER, csv_line(503), csv_line(504), "broken"])[1::2],
    ]


def _make_documents() -> list[dict]:
    def make_document(customer_id: int, overrides: dict[str, str]) -> str:
        row = customer(customer_id, dt_customer={"$date": "2013-04-25T00:00:00Z"})
        fields = {
            name: json.dumps(row[name.lower()]) for name in schema.RAW_SCHEMA.names
        } | overrides
        return (
            "{"
            + ", ".join(f"{json.dumps(name)}: {text}" for name, text in fields.items())
            + "}"
        )

    cases = [{name: text} for name, texts in JSON_VALUES.items() for text in texts]
    texts = [make_document(i, overrides) for i, overrides in enumerate(cases)]
    texts += [make_document(1000, {})] * 30 + [
        make_document(900, {}),
        "{}",
        ' {\n"ID" : 901 } ',
        *NON_OBJECT_JSON,
    ]
    return [{"doc_key": f"{i:024x}", "doc_json": text} for i, text in enumerate(texts)]
