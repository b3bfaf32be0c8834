"""The documents and email address in this module are synthetic test data."""

import numpy as np
import pytest

import corpus_pipeline
from callaudit.llm.queries import read_table
from callaudit.session import materialize_parquet
from tests.helpers import nulls_first, values
from tests.llm import brute_force
from tests.llm.made_up import SCHEMA, TextGenerator, write_documents


def test_pipeline_applies_each_stage_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    generator = TextGenerator(1)
    clean_rows = [
        {"doc_id": i, "text": generator.prose(150, lang), "lang": lang}
        for i, lang in enumerate(["en", "de", "fr"] * 4)
    ]
    benchmark_text = generator.prose(30)
    pii_prefix = generator.prose(80)
    null_id_text = generator.prose(80, "de")
    rows = [
        *clean_rows,
        clean_rows[0],
        clean_rows[1] | {"source": "another"},
        (20, None),
        (21, "12345"),
        (22, "漢字" * 50),
        (30, clean_rows[2]["text"]),
        (31, generator.edit(clean_rows[3]["text"], 1)),
        (None, clean_rows[4]["text"]),
        (40, f"{generator.prose(400)} {benchmark_text} {generator.prose(40)}"),
        (50, f"{pii_prefix} jo@example.com"),
        (None, null_id_text),
    ]
    stage_outputs = []
    original_settle = corpus_pipeline.settle
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df: stage_outputs.append(original_settle(df)) or stage_outputs[-1],
    )
    chunks_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, rows, [benchmark_text])
    )

    retained_ids = [None, *range(12), 50]
    ids_dropped_downstream = [[None, 0, 1, 30, 31, 40], [40], [], []]
    assert [values(df, "doc_id") for df in stage_outputs[:4]] == [
        sorted(retained_ids + ids, key=nulls_first) for ids in ids_dropped_downstream
    ]
    assert all(df.columns == SCHEMA.names for df in stage_outputs[:4])
    assert all(
        len(text) == n_chars
        for text, n_chars in values(stage_outputs[3], "text", "n_chars")
    )
    expected_texts = [
        null_id_text,
        *(row["text"] for row in clean_rows),
        f"{pii_prefix} <EMAIL>",
    ]
    encode = brute_force.make_encoder("byte_bpe_50k.json", 0)
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in values(chunks_df, "doc_id", "input_ids")
    ] == list(map(encode, expected_texts))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3]),
        ("near_duplicates", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("pii", [None, 1, 1, 2, 3]),
        ("packing", [None, 1, 1, 2, *[3] * 98]),
    ],
)
def test_individual_stage_handles_nulls_and_empty_texts(spark, tmp_path, name, kept):
    data_dir = write_documents(
        tmp_path,
        [(None, None), (1, ""), (1, ""), (2, None), (3, "word " * 100_000)],
        [None, ""],
    )
    assert (
        values(
            materialize_parquet(
                dict(corpus_pipeline.STAGES)[name](
                    spark, read_table(spark, data_dir), data_dir
                )
            ),
            "doc_id",
        )
        == kept
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
