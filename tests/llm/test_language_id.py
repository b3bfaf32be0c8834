import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callaudit.llm import queries
from callaudit.llm.context_tree import (
    compute_code_lengths,
    extract_ngrams,
    build_context_tree,
)
from callaudit.llm.language_id import train_language_model
from tests.helpers import Snapshot, nulls_first, values
from tests.llm.made_up import SYLLABLES, TextGenerator, documents, write_documents


def brute_force_code_length(train_texts, text, order):
    counts_by_context = {}
    for train_text in train_texts:
        train_text = b"\n" * order + train_text.encode()
        for pos in range(order, len(train_text)):
            for depth in range(order + 1):
                counts_by_context.setdefault(train_text[pos - depth : pos], Counter())[
                    train_text[pos]
                ] += 1
    text = b"\n" * order + text.encode()
    for pos in range(order, len(text)):
        probability, excluded = 1, set()
        for byte_counts in filter(
            None,
            (
                counts_by_context.get(text[pos - depth : pos])
                for depth in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            probability *= (byte_counts[text[pos]] or len(byte_counts)) / total
            if text[pos] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            probability /= 256 - len(excluded)
        yield -math.log2(probability)


@pytest.mark.parametrize("order", [0, 2, 4, 7])
def test_code_lengths_match_brute_force(order):
    generator = TextGenerator(1)
    train_texts = [generator.prose(80, "fr"), "", generator.prose(30, "de")]
    texts = [generator.prose(20, "fr"), "", "\0q😀"]
    bits = compute_code_lengths(
        build_context_tree(pa.array(train_texts), order),
        extract_ngrams(pa.array(texts), order)[0],
    )
    assert bits == pytest.approx(
        [
            length
            for text in texts
            for length in brute_force_code_length(train_texts, text, order)
        ]
    )


@pytest.mark.parametrize("context", [b"eau", b"xyz", b"zz "])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.exp2(
        -compute_code_lengths(
            build_context_tree(pa.array([TextGenerator(1).prose(99, "fr")]), 3), ngrams
        )
    ).sum() == pytest.approx(1)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    sample = Snapshot(data_root / "sf0.01")
    true_labels = dict(values(sample["documents"], "doc_id", "lang"))
    held_out = values(
        queries.predicted_languages(spark, sample.folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(held_out) > 200
        and np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out]) >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    generator = TextGenerator(2)
    is_held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    true_labels = {doc_id: generator.choice(list(SYLLABLES)) for doc_id in range(60)}
    rows = [
        {
            "doc_id": i,
            "text": generator.prose(60, lang),
            "lang": "xx" if is_held_out(i) else lang,
        }
        for i, lang in true_labels.items()
    ]
    predictions_df = queries.predicted_languages(spark, write_documents(tmp_path, rows))
    assert values(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (i, is_held_out(i), lang) for i, lang in true_labels.items()
    ]


def test_all_rows_are_undetermined_without_labels(spark, corpus):
    rows, data_dir = corpus
    expected = sorted(((doc_id, "und", 0.0) for doc_id, _ in rows), key=nulls_first)
    assert (
        values(
            queries.predicted_languages(spark, data_dir), "doc_id", "lang_pred", "score"
        )
        == expected
    )


def test_predict_handles_ties_unknown_scripts_and_long_texts(spark):
    generator = TextGenerator(3)
    shared_text = generator.prose(300, "de")
    train_rows = [
        ("en", generator.prose(50_000)),
        ("fr", generator.prose(300, "fr")),
        ("de", shared_text),
        ("at", shared_text),
        ("xx", "123"),
        ("xx", None),
    ]
    model = train_language_model(
        documents(spark, [{"lang": lang, "text": text} for lang, text in train_rows]),
        sample_bytes=3000,
    )
    texts = [
        None,
        "",
        "12 + 3",
        generator.prose(50, "de"),
        "漢字" * 20,
        f"{generator.prose(5000)} {generator.prose(50_000, 'fr')}",
    ]
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict(F.col("text")).alias("it")
    )
    assert [
        (pred["lang_pred"], round(pred["score"], 3))
        for _, pred in sorted(predictions_df.collect())
    ][:4] == [("und", 0)] * 3 + [("at", 0.5)]
    (_, unknown_script_pred), (_, long_text_pred) = sorted(predictions_df.collect())[4:]
    assert (
        model.languages == ["at", "de", "en", "fr"]
        and unknown_script_pred["score"] < 0.01
        and long_text_pred["lang_pred"] == "fr"
    )
