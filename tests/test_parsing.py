import csv
import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from blocktime.functions.json_values import (
    json_code,
    json_integer,
    json_number,
    json_string,
)
from blocktime.functions.parsing import split_csv_line, parse_text
from blocktime.operators.frames import create_local_dataframe
from blocktime.operators.json_objects import extract_fields
from tests.support import collect_records

TEXT_PARSE_CASES = {
    "double": {" -1.50 ": -1.5, "1e3": 1000.0, ".5": 0.5, "+7.": 7.0},
    "int": {"1.00": 1, "0": 0, "0.5": None, "1e10": None},
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2023-1-5": None,
        "2023": None,
    },
}


@pytest.mark.parametrize("kind", TEXT_PARSE_CASES)
def test_text_is_parsed_strictly(spark, kind):
    invalid = dict.fromkeys(
        [None, "", " ", "n/a", "NaN", "Infinity", "1e999", "1d", "0x10", "1,5"]
    )
    cases = {**TEXT_PARSE_CASES[kind], **invalid}
    parsed = create_local_dataframe(spark, zip(cases), "text string").withColumn(
        "value", parse_text(col("text"), kind)
    )
    assert {row["text"]: row["value"] for row in collect_records(parsed)} == cases


def test_split_csv_line_matches_python_csv_module(spark):
    long_field = '"' + 'x,""' * 50_000 + '"'
    lines = ["a,,c,", '"a,b","say ""hi""",""', ' a , "b"', '5" nail,b', '""""']
    lines.append(f"é,{long_field},z")
    parsed = create_local_dataframe(spark, zip(lines), "line string").select(
        split_csv_line(col("line")).alias("fields")
    )
    expected = [*csv.reader(lines[:-1]), ["é", 'x,"' * 50_000, "z"]]
    assert [row["fields"] for row in collect_records(parsed)] == expected


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_with_python(text):
    try:
        document = json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        document = None
    fields = document if isinstance(document, dict) else {}
    string, code, number, integer = map(fields.get, "SCNI")
    return {
        "text": text,
        "readable": isinstance(document, dict),
        "s": string if type(string) is str else None,
        "c": str(code) if type(code) in (str, int) and code != "" else None,
        "n": float(number) if type(number) in (int, float) else None,
        "i": integer if type(integer) is int and -(2**63) <= integer < 2**63 else None,
    }


def test_json_parsing_matches_python_json_module(spark):
    # Synthetic documents, plus deliberately corrupted copies.
    values = [
        0,
        -7,
        2**63 - 1,
        10**40,
        1.0,
        -2.5e-3,
        0.1,
        "",
        " ",
        "12",
        " 1.5",
        "n/a",
        None,
        True,
    ]
    values += [
        'say "hi" ',
        "back\\",
        '\\" \\u0022 ',
        "✈ 遅延\n",
        [1, "a"],
        {"S": "inner"},
    ]
    texts = [
        json.dumps(dict.fromkeys("SCNI", value), ensure_ascii=False) for value in values
    ]
    texts += [
        None,
        "",
        " ",
        "null",
        "3",
        '"S"',
        "{}",
        '[{"N": 1}]',
        "plain",
        '{"s": "lower"}',
    ]
    texts += [
        '{"N": 1} x',
        '{"N": 1}{"N": 2}',
        '{"N": 1}, {"N": 2}',
        '{"N": 1}]}',
        '{"N": 1,}',
    ]
    texts += [
        "{'N': 1}",
        '{"N": NaN}',
        '{"N": 01}',
        '{"N": 1, "N": 2}',
        '{" N": 1, "I": 1e2}',
    ]
    texts += ['{"\\u004e": 4, "S": "\\u0022 x"}', '\n{\r\n\t"N" : 2 }\n']
    suffixes = [
        '],"x":[',
        '], "x": [1',
        ', {}], "x": [1',
        ', {"closed": true}]}',
        '], "items": [{}',
    ]
    texts += ['{"N": 1}' + suffix for suffix in suffixes]
    rng = random.Random(7)
    for _ in range(1500):
        text = json.dumps(
            {key: rng.choice(values) for key in rng.sample("SCNIX", 4)}, indent=1
        )
        index = rng.randrange(len(text))
        texts += [
            text,
            text[:index],
            text[:index] + rng.choice('{}[]",:\\ x') + text[index + 1 :],
        ]

    parsers = {"s": json_string, "c": json_code, "n": json_number, "i": json_integer}
    parsed = extract_fields(
        create_local_dataframe(spark, zip(texts), "text string"), "text", parsers
    )
    assert [
        row for row in collect_records(parsed) if row != _parse_with_python(row["text"])
    ] == []
