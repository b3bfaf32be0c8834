"""Test word error counts against a full-matrix edit distance implementation. All calls are synthetic."""

import numpy as np
import pytest
import regex

from callaudit.analytics.word_errors import (
    compute_edit_distance,
    compute_transcript_word_errors,
    with_word_errors,
)
from callaudit.queries.intake import measure_word_errors
from tests.brute_force.audit import LICENCE_MARKER, read_transcript, filter_transcripts
from tests.brute_force.basics import get_latest_rows, words
from tests.helpers import assert_same_rows, values
from tests.made_up import (
    BATCH,
    BATCH_ID,
    NOW,
    make_transcript_json,
    make_df,
    landed,
    script,
)

TABLES = "built-1,sf0.001,empty"
ERROR_COUNT_COLUMNS = ("n_errors", "n_substituted", "n_deleted", "n_inserted")


def compute_reference_edit_counts(reference, hypothesis):
    row = [(j, 0, 0, j) for j in range(len(hypothesis) + 1)]
    for i, ref_word in enumerate(reference, 1):
        prev_row, row = row, [(i, 0, i, 0)]
        for hyp_word, diagonal, top in zip(hypothesis, prev_row, prev_row[1:]):
            left = row[-1]
            substitution_cost = int(ref_word != hyp_word)
            row.append(
                min(
                    (
                        diagonal[0] + substitution_cost,
                        diagonal[1] + substitution_cost,
                        diagonal[2],
                        diagonal[3],
                    ),
                    (top[0] + 1, top[1], top[2] + 1, top[3]),
                    (left[0] + 1, left[1], left[2], left[3] + 1),
                )
            )
    return row[-1]


def test_query_matches_full_matrix_edit_distance(spark, snapshot):
    latest_scripts = get_latest_rows(snapshot["scripts"], "created_at")
    expected = []
    for file in filter_transcripts(snapshot["landing_files"]):
        transcript, _ = read_transcript(file)
        reference_script = latest_scripts.get(transcript["script_id"], {})
        for side in ("agent", "customer"):
            texts = reference_script.get(f"{side}_text"), transcript[f"{side}_text"]
            if None in texts:
                continue
            reference, hypothesis = (
                words(regex.sub(r"\p{P}", "", text.lower())) for text in texts
            )
            counts = dict(
                zip(
                    ERROR_COUNT_COLUMNS,
                    compute_reference_edit_counts(reference, hypothesis),
                )
            )
            expected.append(
                counts
                | {
                    "account_name": file["account_name"],
                    "path": file["path"],
                    "side": side,
                    "script_id": transcript["script_id"],
                    "account_id": reference_script["account_id"],
                    "n_words": len(reference),
                    "word_error_rate": (
                        counts["n_errors"] / len(reference) if reference else None
                    ),
                }
            )
    assert_same_rows(measure_word_errors(spark, snapshot.folder), expected)


@pytest.mark.parametrize("shift", [0, 31, 32, 33, 34, 90])
def test_edit_distance_band_widens_for_alignments_far_from_diagonal(shift):
    rng = np.random.default_rng(shift)
    for vocab_size in (2, 5, 1000):
        reference = rng.integers(vocab_size, size=200)
        hypothesis = np.roll(reference, shift)[: rng.integers(190, 201)]
        assert (
            compute_edit_distance(reference, hypothesis)
            == compute_reference_edit_counts(reference.tolist(), hypothesis.tolist())[
                :2
            ]
        )


def test_word_errors_are_counted_by_type(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    cases = [
        ("It's ÉLO, «hello»!", "its\xa0élo - hello", (3, 0, 0, 0, 0, 0.0)),
        ("a b", "b c", (2, 2, 0, 1, 1, 1.0)),
        ("a", "x y z", (1, 3, 1, 0, 2, 3.0)),
        ("...", "a $", (0, 2, 0, 0, 2, None)),
        ("a b", None, (2, 2, 0, 2, 0, 1.0)),
        (
            long_text,
            long_text.replace("w7 ", "").replace("w29999", "x y"),
            (30_000, 3, 1, 1, 1, 0.0001),
        ),
    ]
    df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "n int, said string, heard string",
    )
    actual = values(
        with_word_errors(df, "said", "heard"),
        "n",
        "n_words",
        *ERROR_COUNT_COLUMNS,
        "word_error_rate",
    )
    assert actual == [(n, *case[2]) for n, case in enumerate(cases)]


def test_each_transcript_of_stored_call_is_compared_with_latest_script(spark):
    first_path = f"{BATCH}/7.wav.json"
    second_path = f"{BATCH}/again/7.wav.json"
    files = [landed(first_path, make_transcript_json("no", "hello"))] * 2 + [
        landed(second_path, make_transcript_json(LICENCE_MARKER)),
        landed(f"{BATCH}/8.wav.json", make_transcript_json()),
    ]
    scripts = [
        script(f"acme_{BATCH_ID}_7"),
        script(
            f"acme_{BATCH_ID}_7",
            agent_text="Hello.",
            customer_text="Expired",
            created_at=NOW,
        ),
    ]
    errors_df = compute_transcript_word_errors(
        make_df(spark, "landing_files", files), make_df(spark, "scripts", scripts)
    )
    assert values(errors_df, "path", "side", "n_errors") == [
        (first_path, "agent", 0),
        (first_path, "customer", 1),
        (second_path, "customer", 4),
    ]
