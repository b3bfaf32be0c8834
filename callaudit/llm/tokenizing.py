"""Encode texts with a `tokenizers` file, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from callaudit.llm.arrays import MEGABYTE, to_binary_array, to_byte_buffer
from callaudit.llm.memo import MemoCache

_CACHE_BYTES = 40 * MEGABYTE
_WORDS_PER_CALL = 256

# Cannot occur inside a word, because texts are always split between these two characters.
_SEPARATOR = "q,"

# A published split pattern that, like the byte-level one, separates words, punctuation and whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker `Encoder`. The file is broadcast, so executors need no local copy."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder that produces the same ids as encoding each full text without special tokens.

    Special token strings are treated as plain text, so documents cannot inject control tokens.
    Texts are split into words only if the tokenizer pipeline is known to split at the same boundaries.
    """

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._by_word = _encodes_words_independently(json.loads(definition))
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._look_up = MemoCache(
            self._ask_for_words if self._by_word else self._ask_for_texts, memo_bytes
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return np.insert(ids.view("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _ask_for_texts(self, texts: np.ndarray) -> pa.Array:
        return pa.array([self._ids_of(text).tobytes() for text in texts], pa.binary())

    def _ask_for_words(self, words: np.ndarray) -> pa.Array:
        """Encode words in batches, joined by a separator token that is dropped from the result."""
        separator = _SEPARATOR.encode()
        ids = np.concatenate(
            [
                self._ids_of(separator.join([*batch, b""]))
                for batch in batched(words, _WORDS_PER_CALL)
            ]
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return to_binary_array(
            np.delete(ids, separator_indices),
            np.concatenate([[0], separator_indices - np.arange(len(words))]),
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and (
            pre_tokenizers[0] == _WORD_SPLIT
            or pre_tokenizers[0].get("use_regex", True)
            and not normalizers
        )
        and all(step == _WORD_SPLIT or is_byte_level(step) for step in pre_tokenizers)
        and all(
            step == _COLLAPSE_WHITESPACE or step["type"] in ("NFC", "Lowercase")
            for step in normalizers
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: before the space or newline preceding a word, and between a-z and a comma or full stop."""
    current, following = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((current == ord(" ")) | (current == ord("\n"))) & (
        following > ord(" ")
    )
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_boundary[:-2] &= following != lead_byte
    is_boundary[1:-1] |= (
        (current >= ord("a"))
        & (current <= ord("z"))
        & ((following == ord(",")) | (following == ord(".")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
