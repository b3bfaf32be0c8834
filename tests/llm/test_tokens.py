"""Tests for tokenization, sequence packing and token files."""

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callaudit.llm import queries
from callaudit.llm.differencing import partition_balanced, pack
from callaudit.llm.memo import MemoCache
from callaudit.llm.packing import pack_sequences
from callaudit.llm.token_files import TokenFile, read_token_files, write_token_files
from callaudit.llm.tokenizing import Encoder, get_tokenizer_path
from tests.helpers import group_rows, nulls_first, collect_rows, values
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, documents

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　.,'!1aZéΣİ́😀",
    "  ",
    "'s",
    "'ll",
    "word",
    "q,",
    "Q,",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def encoders(request):
    return Encoder(
        Path(get_tokenizer_path(request.param)).read_text()
    ), brute_force.make_encoder(request.param, 7)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        max_size=20,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cache_eviction_does_not_change_token_ids(name):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(), memo_bytes=2000)
    reference_encode = brute_force.make_encoder(name, 7)
    for seed in range(12):
        text = TextGenerator(seed).prose(200)
        assert encoder.encode(pa.array([text]), 7)[0].tolist() == reference_encode(text)


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr("callaudit.llm.memo.hash", len, raising=False)
    cache = MemoCache(
        lambda keys: pa.array([2 * key for key in keys], pa.binary()), limit_bytes=1000
    )
    for keys in ([b"ab", b"cd"], [], [b"cd", b"e", b"ab", b"fg"]):
        assert cache(pa.array(keys, pa.binary())).to_pylist() == [
            2 * key for key in keys
        ]


def test_encoder_falls_back_to_full_text_when_word_splitting_is_unsupported():
    definition = json.loads(Path(get_tokenizer_path(BYTE_LEVEL)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "one, two.\nthree"
    assert Encoder(definition).encode(pa.array([text]), 0)[0].tolist() == [
        *Tokenizer.from_str(definition).encode(text).ids,
        0,
    ]


def test_differencing_matches_textbook_partitions():
    items = [(length, (length,)) for length in (8, 7, 6, 5, 4)]
    assert [total for total, _ in partition_balanced(items, 2)] == [14, 16]
    assert [total for total, _ in partition_balanced(items, 3)] == [8, 11, 11]


def test_pack_adds_bins_until_none_exceeds_capacity():
    assert (
        pack([], 10) == []
        and len(pack([6, 6, 6], 10)) == 3
        and len(pack([5] * 8, 10)) == 4
    )
    lengths = random.Random(1).choices(range(1, 1024), k=1500)
    bins = pack(lengths, 1024)
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(1500))
    assert max(sum(lengths[item] for item in bin_items) for bin_items in bins) <= 1024
    assert sum(lengths) > 0.95 * 1024 * len(bins)


def test_each_token_is_packed_into_exactly_one_chunk(spark, corpus):
    (rows, data_dir), encode = corpus, brute_force.make_encoder(BYTE_LEVEL, 0)
    chunks = collect_rows(queries.packed_pieces(spark, data_dir))
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            brute_force.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 1024)
    ]
    assert values(
        chunks, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == sorted(expected, key=nulls_first)
    for sequence in group_rows(chunks, lambda chunk: chunk["sequence_id"]).values():
        offsets, lengths = zip(*values(sequence, "offset", "length"))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 1024


def test_sample_documents_need_little_padding(spark, data_root):
    chunks = collect_rows(queries.packed_pieces(spark, str(data_root / "sf0.01")))
    assert sum(values(chunks, "length")) > 0.95 * 1024 * len(
        set(values(chunks, "sequence_id"))
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "a b c d")], partitions=1)
    sequences = values(
        pack_sequences(docs_df, get_tokenizer_path(BYTE_LEVEL), 9, capacity=7),
        "n_tokens",
        "input_ids",
    )
    assert [
        (n_tokens, np.frombuffer(ids, "<u4")[n_tokens - 1 :].tolist())
        for n_tokens, ids in sequences
    ] == [(4, [9]), (5, [9, 9, 9])]


def test_token_files_round_trip_all_rows_in_order(spark, corpus):
    (rows, data_dir), encode = corpus, brute_force.make_encoder(WORD_LEVEL, 2)
    stored_rows = sorted(
        collect_rows(queries.stored_token_ids(spark, data_dir)),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, len(ids), brute_force.crc32(ids))
        for doc_id, ids in ((i, encode(text)) for i, text in rows)
    ]
    assert values(stored_rows, "doc_id", "n_tokens", "ids_crc32") == sorted(
        expected, key=nulls_first
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda i: (i is None, i)
    )
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in stored_rows),
    ][:-1]


def test_reads_are_zero_copy_across_many_small_files(spark, tmp_path, many_tasks):
    generator = TextGenerator(5)
    output_dir = f"{tmp_path}/token files"
    encode = brute_force.make_encoder(BYTE_LEVEL, 70_000)
    rows = [
        (doc_id, generator.prose(generator.randint(1, 30))) for doc_id in range(200)
    ]
    write_files = lambda: write_token_files(
        documents(spark, rows),
        output_dir,
        get_tokenizer_path(BYTE_LEVEL),
        70_000,
        16,
        file_tokens=300,
    )
    manifest, ids, doc_offsets = (
        values(write_files(), "start", "file", "n_sequences"),
        [],
        [],
    )
    Path(output_dir, "tokens-of-a-lost-attempt.arrows").write_bytes(b"cut")
    for start, name, n_sequences in manifest:
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(output_dir, name)
        assert (start, n_sequences) == (
            len(ids),
            len(token_file),
        ) and pa.total_allocated_bytes() <= allocated_before
        for i in range(len(token_file)):
            row, mask = token_file[i]
            doc_offsets += [
                (doc["doc_id"], len(ids) + doc["offset"])
                for doc in token_file.rows["documents"][i].as_py()
            ]
            ids += row[mask.to_pylist()].tolist()
            assert len(row) == 16 and not row.flags.owndata
    assert len(manifest) > 8 and ids == [
        token_id for _, text in rows for token_id in encode(text)
    ]
    assert values(read_token_files(spark, output_dir), "doc_id", "start") == doc_offsets
    with pytest.raises(FileExistsError):
        write_files()
