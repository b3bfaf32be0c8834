"""Plain Python reference implementations of the corpus operators, processing one document or pair at a time."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from callaudit.llm.tokenizing import get_tokenizer_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def shingles(tokens, width):
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_near_duplicate_groups(rows, width, threshold_pct):
    rows = list(set(rows))
    shingle_sets = [
        shingles(words((text or "").encode().lower().decode()), width)
        for _, text in rows
    ]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": min(
                (i for (i, _), g in zip(rows, groups) if g == group and i is not None),
                default=None,
            ),
        }
        for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups)
    ]


def flag_duplicate_units(rows, split_fn, window):
    """Yield `(doc_id, units, duplicate mask)` for each distinct document."""
    documents = [
        (doc_id, math.inf if doc_id is None else doc_id, split_fn(text or ""))
        for doc_id, text in set(rows)
    ]
    min_ranks = {}
    for _, rank, units in documents:
        for pos in range(len(units) - window + 1):
            min_ranks[units[pos : pos + window]] = min(
                rank, min_ranks.get(units[pos : pos + window], rank)
            )
    for doc_id, rank, units in documents:
        duplicate_mask = [False] * len(units)
        for pos in range(len(units) - window + 1):
            if min_ranks[units[pos : pos + window]] < rank:
                duplicate_mask[pos : pos + window] = [True] * window
        yield doc_id, units, duplicate_mask


def deduplicate_byte_spans(rows, length=50):
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(duplicate_mask),
            "n_spans": sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            "kept_sha256": sha256(
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                )
            ),
        }
        for doc_id, data, duplicate_mask in flag_duplicate_units(
            rows, str.encode, length
        )
    ]


def repeated_words(rows, window=13):
    return [
        {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_removed": sum(duplicate_mask),
            "kept_sha256": sha256(
                " ".join(
                    word
                    for word, is_duplicate in zip(tokens, duplicate_mask)
                    if not is_duplicate
                ).encode()
            ),
        }
        for doc_id, tokens, duplicate_mask in flag_duplicate_units(
            rows, lambda text: tuple(words(text)), window
        )
    ]


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def _digits(value):
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def find_seed_spans(text):
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_encoder(tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
