"""Test CSV and JSON parsing against Python reference parsers on synthetic, deliberately malformed input."""

import json
import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clientela.functions.csv_fields import MISSING_TOKENS, parse_record, split_fields
from clientela.sources.documents import count_field_types, load_documents
from tests.builders import make_df
from tests.comparison import assert_same_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def reference_split(line: str) -> list[str | None] | None:
    fields, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    if any(
        '"' in field and field != '"' + value.replace('"', '""') + '"'
        for field, value in zip(fields, values)
    ):
        return None
    return [None if value in MISSING_TOKENS else value for value in values]


def plain_object(text: str) -> dict | None:
    def reject_constant(token: str):
        raise ValueError(token)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def reference_date(year: str, month: str, day: str) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def test_split_fields_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    lines = {
        "".join(rng.choices(['"', '"', ",", ",", "a", " ", "\\", "NA"], k=i % 9))
        for i in range(9000)
    }
    split_df = make_df(spark, "line string", zip(lines)).select(
        "line", split_fields(col("line"))
    )
    assert dict(split_df.collect()) == {line: reference_split(line) for line in lines}


def test_parses_valid_dates_and_flags_invalid_dates(spark):
    years = (1900, 2000, 2012, 2013)
    date_strings = [
        f"{day:02d}-{month:02d}-{year}"
        for day in range(33)
        for month in range(14)
        for year in years
    ]
    record = parse_record(col("line"), StructType.fromDDL("day date"))
    parsed_df = make_df(spark, "line string", zip(date_strings)).select(
        "line", record["values"]["day"], record["bad_fields"]
    )
    expected = {
        text: reference_date(*reversed(text.split("-"))) for text in date_strings
    }
    assert_same_rows(
        parsed_df.collect(),
        [(text, day, "" if day else "day") for text, day in expected.items()],
    )


@pytest.fixture(scope="module")
def documents() -> list[str]:
    rng = random.Random(2)
    values = [
        "1",
        "-0",
        "40000",
        "2.5",
        "1e2",
        "null",
        "true",
        '""',
        '"5"',
        '" a"',
        r'"q\"',
        r'"b\\"',
        r'"\" c"',
        "[]",
    ]
    values += [
        '"2013-04-25"',
        '"2013-02-30"',
        '{"$date":"2012-02-29T00:00:00Z"}',
        '{"n":1}',
        '[1,"x"]',
        "NaN",
        "01",
    ]
    mutations = [
        '"',
        "\\",
        "}",
        "]",
        ",",
        ":",
        " ",
        "{",
        "'",
        "\t",
        ',{"end":0}',
        "",
        "",
    ]

    def make_document() -> str:
        names = rng.sample(["n", "text", "day", "N", "end", " n"], rng.randint(0, 4))
        text = "{" + ",".join(f'"{name}":{rng.choice(values)}' for name in names) + "}"
        offset = rng.randint(0, len(text))
        return rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(mutations)
                + text[offset + rng.randint(0, 1) :],
            ]
        )

    return [make_document() for _ in range(6000)]


def test_load_documents_matches_reference_on_random_documents(spark, documents):
    def extract_typed_values(fields: dict) -> tuple:
        number, text, day = (fields.get(name) for name in ("n", "text", "day"))
        day = day.get("$date") if isinstance(day, dict) else day
        date_match = (
            re.match(r"(\d{4})-(\d\d)-(\d\d)", day) if isinstance(day, str) else None
        )
        return (
            number if type(number) is int and -(2**15) <= number < 2**15 else None,
            text if isinstance(text, str) else None,
            date_match and reference_date(*date_match.groups()),
        )

    raw_df = make_df(
        spark, "doc_key string, doc_json string", zip(documents, documents)
    )
    result = load_documents(
        raw_df, StructType.fromDDL("n smallint, text string, day date")
    )
    parsed_docs = [(text, plain_object(text)) for text in documents]
    assert_same_rows(
        result.rejected.collect(),
        [(text, text) for text, fields in parsed_docs if fields is None],
    )
    expected_accepted = [
        (text, *extract_typed_values(fields))
        for text, fields in parsed_docs
        if fields is not None
    ]
    assert_same_rows(result.accepted.collect(), expected_accepted)


def test_count_field_types_matches_reference_on_random_documents(spark, documents):
    expected = Counter()
    for fields in map(plain_object, documents):
        if fields is None:
            expected[None, "broken"] += 1
        else:
            expected.update(
                (name, JSON_TYPES.get(type(value), "null"))
                for name, value in fields.items()
            )
    counts = count_field_types(
        make_df(spark, "doc_json string", zip(documents))
    ).collect()
    assert {(name, json_type): n_docs for name, json_type, n_docs in counts} == expected
