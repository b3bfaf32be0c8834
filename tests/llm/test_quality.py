"""The low-quality texts and insults in this module are synthetic test data."""

import numpy as np

from callaudit.llm import quality, queries
from tests.helpers import Snapshot, assert_same_rows, collect_rows, values
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, documents

WORDS = TextGenerator(1).words(120)
CLEAN_TEXT = " ".join(WORDS) + "."
FAILED_RULES_BY_TEXT = {
    CLEAN_TEXT: [],
    f"{CLEAN_TEXT} A closer look.": [],
    None: ["too_short"],
    " ".join(WORDS[:49]): ["too_short"],
    " ".join(WORDS[:50]): [],
    f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_phrases"],
    CLEAN_TEXT + "\nYes." * 3: ["repeated_lines"],
    " ".join(f"{word}#" for word in WORDS): ["many_symbols"],
    " ".join(word * 5 for word in WORDS): ["odd_word_length"],
    " ".join(f"{word}1234" for word in WORDS): ["few_letters"],
    CLEAN_TEXT.upper(): ["shouting"],
    "\n".join(" ".join(WORDS[i : i + 10]) for i in range(0, 120, 10)): [
        "unfinished_lines"
    ],
    "\n".join(" ".join(WORDS[i : i + 10]) + ". \r" for i in range(0, 120, 10)): [],
    f"{CLEAN_TEXT} You IDIOT!": ["insults"],
}


def test_quality_metrics_match_brute_force(spark, corpus):
    rows, data_dir = corpus
    results = collect_rows(queries.quality_verdicts(spark, data_dir))
    expected = [
        {"doc_id": doc_id} | brute_force.compute_quality_metrics(text)
        for doc_id, text in rows
    ]
    assert_same_rows(
        results,
        expected,
        ignoring=["kept", "passes_strict", "failed_bits", "failed_rules"],
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_rules_have_distinct_bits_and_policies_need_only_stored_metrics(
    spark, tmp_path
):
    quality.write_quality_metrics(
        documents(spark, enumerate(FAILED_RULES_BY_TEXT)), f"{tmp_path}/ledger"
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert values(
        metrics_df.withColumn("rules", quality.failed_rules()), "doc_id", "rules"
    ) == list(enumerate(FAILED_RULES_BY_TEXT.values()))
    assert [
        metrics_df.filter(policy.keeps()).count()
        for policy in (quality.MINIMAL, quality.STANDARD, quality.STRICT)
    ] == [11, 5, 4]

    ablations = {
        row["rule"]: row
        for row in collect_rows(
            quality.compute_rule_ablations(metrics_df, quality.STANDARD)
        )
    }
    for rule in quality.RULES:
        active_rules = set(quality.STANDARD.rules) ^ {rule}
        passing_texts = [
            text
            for text, failed in FAILED_RULES_BY_TEXT.items()
            if not active_rules & set(failed)
        ]
        assert ablations[rule] == {
            "policy": "standard-1",
            "rule": rule,
            "enabled": rule != "insults",
            "docs_kept": 5,
            "docs_failed": sum(
                rule in failed for failed in FAILED_RULES_BY_TEXT.values()
            ),
            "docs_kept_if_toggled": len(passing_texts),
            "words_kept_if_toggled": sum(
                len(brute_force.words(text)) for text in passing_texts
            ),
        }


def test_quality_filter_agrees_with_sample_labels(spark, data_root):
    sample = Snapshot(data_root / "sf0.01")
    results = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, sample.folder))
    }
    labeled_results = [
        label | results[label["doc_id"]]
        for label in sample["labels"]
        if results[label["doc_id"]]["n_words"] >= 50
    ]
    assert np.mean([row["kept"] for row in labeled_results if row["quality"]]) > 0.98
    assert (
        np.mean([row["kept"] for row in labeled_results if not row["quality"]]) < 0.05
    )
    # The insult blocklist is English-only, and some toxic samples are in other languages.
    assert all(
        row["toxic"] for row in labeled_results if "insults" in row["failed_rules"]
    )
    assert (
        np.mean([row["passes_strict"] for row in labeled_results if row["toxic"]])
        < 0.25
    )
