"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callaudit.functions.pii import DEFAULT_PATTERNS, Pattern
from callaudit.operators.redaction import Redactor, detect_pii, find_leaks
from tests.brute_force.privacy import PiiFinder
from tests.helpers import collect_rows, values
from tests.made_up import EdgeCaseTables, make_df, script

TERMS = [
    {"term": term, "entity_type": "PERSON"}
    for term in [*EdgeCaseTables.TERMS, "2024-01-15", "a\\E*"]
]
TERMS.append({"term": "Rio", "entity_type": "LOCATION"})

CASES = {
    "Mail jo7@example.com or call +1 (415) 555-0100.": "Mail <EMAIL_ADDRESS> or call <PHONE_NUMBER>.",
    "Host 192.0.2.7, pin 12 34": "Host <IP_ADDRESS>, pin <NUMBER> <NUMBER>",
    "See https://example.com/t/9 on 2024-01-15": "See <URL> on <DATE_TIME>",
    "ab12cd ٣": "ab<NUMBER>cd <NUMBER>",
    "Mm, this is Ana Lee from Rio": "Mm, this is <PERSON> from <LOCATION>",
    "Ana Leeway, Banana, ana, 𐐨Ana, Ana𐐨": "<PERSON> Leeway, Banana, ana, 𐐨Ana, Ana𐐨",
    "<PERSON> PERSON <B> <B": "<PERSON> <PERSON> <B> <PERSON>",
    "Anahttps://example.com": "<PERSON><URL>",
    "St.St.St.St.Ana": "<PERSON>" * 5,
    "Ana Lee.jo@example.com": "<PERSON><EMAIL_ADDRESS>",
    "\x1e\x03 7up \x1e\x1d a\\E*": "\x1e\x03 <PERSON> \x1e\x1d <PERSON>",
    "": "",
    None: None,
}


@pytest.fixture(scope="module")
def terms(spark):
    return make_df(spark, "pii_terms", TERMS)


@pytest.fixture(scope="module")
def redactor(terms):
    return Redactor(terms)


def scan(spark, redactor, texts):
    """Return the redacted text and PII spans, keyed by input text."""

    def build_result(scanner, segments):
        return F.struct(
            scanner.redacted(segments).alias("text"),
            scanner.spans(segments, keep_values=True).alias("spans"),
        )

    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        row["text"]: row["result"][0]
        for row in collect_rows(redactor.scan(df, ["text"], "result", build_result))
    }


def test_redacts_known_cases(spark, redactor):
    assert {
        text: result["text"] for text, result in scan(spark, redactor, CASES).items()
    } == CASES


fragments = st.sampled_from(
    [*EdgeCaseTables.WORDS, " ", " ", " ", ".", "@", "-", "\n"]
) | st.text("abAZ019 .@:/<>_é", max_size=4)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(fragments, max_size=12).map("".join), min_size=40, max_size=60)
)
def test_redaction_matches_brute_force_reference(spark, redactor, texts):
    finder = PiiFinder(TERMS)
    for text, result in scan(spark, redactor, texts).items():
        assert values(
            result["spans"], "start_pos", "end_pos", "entity_type"
        ) == finder.find(text)
        assert all(
            text[span["start_pos"] : span["end_pos"]] == span["value"]
            for span in result["spans"]
        )
        assert result["text"] == finder.redact(text)


def test_find_leaks_returns_only_texts_with_pii(spark, redactor):
    df = spark.createDataFrame(
        [(text,) for text in {*CASES, *CASES.values()}], "text string"
    )
    assert values(find_leaks(df, ["text"], redactor), "text") == sorted(
        text for text in CASES if text
    )


def test_long_texts_are_fully_scanned_within_time_limit(spark, terms):
    texts = ["call Ana on 12 " * 20_000, "a" * 300_000 + " 7"]
    start_time = time.monotonic()
    results = scan(spark, Redactor(terms), texts)
    assert results[texts[0]]["text"] == "call <PERSON> on <NUMBER> " * 20_000
    assert [results[text]["spans"][-1]["end_pos"] for text in texts] == [
        299_999,
        300_002,
    ]
    assert time.monotonic() - start_time < 60


def test_supports_large_and_empty_dictionaries(spark, terms):
    names_df = spark.range(200_000).selectExpr(
        "initcap(translate(string(id), '0123456789', 'abcdefghij')) AS term", "'NRP'"
    )
    text = "Ana of Bcdefg, not Bcdefgh"
    assert (
        scan(spark, Redactor(terms.union(names_df)), [text])[text]["text"]
        == "<PERSON> of <NRP>, not Bcdefgh"
    )
    assert scan(spark, Redactor(terms.limit(0)), [text])[text]["text"] == text


def test_entity_types_and_allow_list_restrict_redaction(spark, terms):
    restricted_redactor = Redactor(
        terms, entities=["PERSON", "NUMBER"], allow_list=["Lee"]
    )
    [result] = scan(
        spark, restricted_redactor, ["Ana, Lee, Rio, 415.555.0100, 7"]
    ).values()
    assert result["text"] == "<PERSON>, Lee, Rio, 415.555.0100, <NUMBER>"


def test_custom_patterns_support_capture_groups_and_scores(spark):
    ticket_redactor = Redactor(
        patterns=[Pattern("TICKET", r"(inc|req) no \d+", score=0.9), *DEFAULT_PATTERNS]
    )
    [result] = scan(spark, ticket_redactor, ["it is req no 12 of Ana"]).values()
    assert (result["text"], result["spans"][0]["score"]) == (
        "it is <TICKET> of Ana",
        0.9,
    )


def test_detect_pii_omits_raw_values_by_default(spark, terms):
    spans_df = detect_pii(
        make_df(spark, "scripts", [script(agent_text=None, customer_text="😀 12")]),
        Redactor(terms),
    )
    assert values(spans_df, "side", "start_pos", "end_pos", "score", "value") == [
        ("customer", 2, 4, 0.38, None)
    ]
