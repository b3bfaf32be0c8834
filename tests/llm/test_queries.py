"""Tests for the built-in queries on the sample documents."""

import re
from html import unescape

import pytest

from callaudit.llm import queries, sql
from tests.helpers import Snapshot, assert_same_rows, values
from tests.llm import brute_force


@pytest.fixture(scope="module")
def sample(data_root):
    return Snapshot(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.similar_documents, sql.SIMILAR_DOCUMENTS, id="similar_documents"
        ),
        pytest.param(queries.repeated_words, sql.REPEATED_WORDS, id="repeated_words"),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert_same_rows(query(spark, sample.folder), sample.sql(statement))


def test_repeated_bytes_matches_brute_force(spark, sample):
    expected = brute_force.deduplicate_byte_spans(
        values(sample["documents"], "doc_id", "text")
    )
    assert_same_rows(queries.repeated_bytes(spark, sample.folder), expected)


def test_page_articles_extracts_article_element_text(spark, sample):
    def parse_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, parse_article_text(html))
        for page_id, html in values(sample["pages"], "page_id", "html")
    ]
    assert (
        values(queries.page_articles(spark, sample.folder), "page_id", "text")
        == expected
    )
