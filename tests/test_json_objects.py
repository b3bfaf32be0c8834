"""Tests for JSON object parsing. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from callaudit.functions import json_objects as js
from tests.brute_force.basics import lenient_object, strict_object
from tests.helpers import collect_rows, values
from tests.made_up import EdgeCaseTables

WELL_FORMED = [
    '{"a": "1", "b": 1, "a": {"c": ["x", null]}, "": " ", "d": "\\u0022 \\" it\'s,}"}',
    "{'a': 'it\\'s \"so\"', 'b': true , }\n",
    '{"end": {}, "objects": [1.5e3], "corrupt": "😀"}',
]


def corrupt_text(text, rng):
    pos = rng.randrange(len(text))
    return rng.choice(
        [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('{}[],:"x\n ') + text[pos:],
        ]
    )


@pytest.mark.parametrize(
    ("lenient", "parse"), [(True, lenient_object), (False, strict_object)]
)
def test_parse_object_entries_matches_python_parser(spark, lenient, parse):
    rng = random.Random(1)
    texts = {
        *WELL_FORMED,
        *EdgeCaseTables.DAMAGED,
        '{"a": 1},{"end":{}}]}',
        '{"a": [1,]}',
        '{"a": 1,,}',
        '{"a": True}',
    }
    texts |= {corrupt_text(text, rng) for text in WELL_FORMED for _ in range(500)}
    entries = F.transform(
        js.parse_object_entries("text", lenient),
        lambda e: F.array(e["key"], js.as_string(e["value"])),
    )
    for row in collect_rows(
        spark.createDataFrame([(text,) for text in texts], "text string").withColumn(
            "entries", entries
        )
    ):
        parsed = parse(row["text"])
        expected = parsed and [
            [key, value if isinstance(value, str) else None] for key, value in parsed
        ]
        assert row["entries"] == expected, row["text"]


def test_string_field_parses_long_strings_with_many_escapes(spark):
    value = '"😀\\' * 200_000
    texts = [(json.dumps({"a": value}),), (json.dumps({"a": value})[:-5],)]
    parsed_df = spark.createDataFrame(texts, "text string").select(
        js.string_field("text", "a").alias("value")
    )
    assert values(parsed_df, "value") == [None, value]
