"""All addresses, numbers and identifiers in this module are synthetic test data."""

import random
import time

import pytest

from callaudit.llm import queries
from callaudit.llm.pii import BootstrapConfig, find_pii, redact_pii
from tests.helpers import assert_same_rows, collect_rows, values
from tests.llm import brute_force
from tests.llm.made_up import documents, write_documents

FRAGMENTS = [
    *" .-@+(_😀é\n0",
    "jo@example.com",
    "a@b.c",
    "192.0.2.7",
    "0255.256.1.1",
    "4111 1111 1111 1111",
    "378282246310005",
    "+1 (415) 555-0100",
    "+49",
    "000000000000",
    "99999999999",
    "word",
]


def find_discovered_identifiers(spark, texts, **config_kwargs):
    rows = collect_rows(
        find_pii(documents(spark, enumerate(texts)), BootstrapConfig(**config_kwargs))
    )
    return sorted(
        texts[row["doc_id"]][span["start"] : span["end"]]
        for row in rows
        for span in row["spans"]
        if span["kind"] == "identifier"
    )


@pytest.mark.parametrize("n_texts", [0, 1500])
def test_seed_spans_match_reference_patterns(spark, tmp_path, n_texts):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))))
        for i in range(n_texts)
    ]
    rows += rows and [*rows[:9], (1, "a@b.c_d@e.f"), (None, "a@b.c"), (-1, None)]
    expected = []
    for doc_id, text in rows:
        spans = brute_force.find_seed_spans(text)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in brute_force.PII_RULES
        }
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            {
                "doc_id": doc_id,
                **counts,
                "base_sha256": brute_force.sha256(serialized_spans.encode()),
                "spans": serialized_spans,
            }
        )
    actual = collect_rows(
        queries.personal_data_spans(spark, write_documents(tmp_path, rows))
    )
    for row in actual:
        row["spans"] = ",".join(
            span
            for span in row["spans"].split(",")
            if not span.startswith("identifier")
        )
    assert_same_rows(actual, expected)


def test_each_bootstrap_iteration_expands_one_hop_from_seeds(spark):
    handles = [f"{'k' * size}-77{'x' * size}" for size in range(2, 10)]
    texts = [f"Please reach: user{i}@example.com" for i in range(20)]
    texts += [f"😀 please reach: {handle}" for handle in handles]
    texts += [f"Member {handle}" for handle in [*handles, "ZX/99/1234"]]
    texts += ["Please reach: 2024-01-15", "Invoice 1234567", "Model AB12345"]
    assert find_discovered_identifiers(spark, texts, turns=1) == sorted(2 * handles)
    assert find_discovered_identifiers(spark, texts) == sorted(
        [*2 * handles, "ZX/99/1234"]
    )


def test_bootstrap_learns_from_known_values_but_not_duplicates_or_date_contexts(spark):
    texts = ["See jo@example.com"] * 30 + ["See ABC-1234"]
    texts += [f"From user{i}@example.com" for i in range(5)] + [
        f"From 2024-01-1{day}" for day in range(5)
    ]
    badges = [f"{'B' * size}000111" for size in range(1, 7)]
    texts += ["From room-1234", *(f"Badge {badge}" for badge in badges)]
    known_values_df = spark.createDataFrame(
        [(badge,) for badge in badges[:5]], "value string"
    )
    assert find_discovered_identifiers(
        spark, texts, known_values=known_values_df
    ) == sorted(badges)


def test_redaction_merges_overlapping_spans_and_handles_long_texts(spark):
    cases = {
        None: None,
        "": "",
        "﻿😀 a@b.c﻿ or 192.0.2.7é": "﻿😀 <EMAIL>﻿ or <IP>é",
        "x@192.0.2.7 +378282246310005.": "<EMAIL> <PHONE>.",
        "é jo@example.com, " * 20_000: "é <EMAIL>, " * 20_000,
        f"{'a' * 300_000} @ {'1' * 300_000} {'1.' * 3} {'a.' * 100_000}": None,
    }
    start_time = time.monotonic()
    docs_df = documents(spark, enumerate(cases))
    redacted_df = redact_pii(docs_df)
    assert values(redacted_df, "doc_id", "text") == [
        (i, expected or text) for i, (text, expected) in enumerate(cases.items())
    ]
    assert (
        redacted_df.columns == docs_df.columns and time.monotonic() - start_time < 120
    )
