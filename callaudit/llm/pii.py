"""Detect PII with regular expressions, then bootstrap from the context of those matches to find more.

Email addresses, IP addresses, card numbers and phone numbers that pass validation are the seeds.
Every other identifier-like token is a candidate. Seeds and candidates are *instances*; the words
before and around a mention, and its token shape, are *patterns*. Each iteration over the bipartite
graph scores patterns by their instances and then instances by their patterns (following Agichtein
and Gravano, 2000). This module uses only native Spark expressions.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callaudit.functions.expressions import let, running_totals
from callaudit.llm.corpus import document_key, id_column, settle, text_column
from callaudit.operators.keyed import skew_join

# Quantifiers are possessive and matches are anchored to the start of a character run, to avoid
# quadratic backtracking and stack overflows. Neither changes what is matched.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# Alphanumeric runs joined by single separators, containing at least one digit or at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}][._/+-])(?=(?:\p{L}++[._/+-]?)*+[0-9@])"
    r"[\p{L}\p{N}]++(?:(?:[@._/+-]|(?<=[0-9])\x20(?=[0-9]))[\p{L}\p{N}]++)*+"
)
_CANDIDATE_LENGTHS = (6, 128)

# Negative examples that lower a pattern's confidence: dates, year ranges, amounts, versions and numbers with a unit.
_NON_PII_PATTERN = "|".join(
    [
        r"\d{4}[./-]\d\d?[./-]\d\d?",
        r"\d\d?[./-]\d\d?[./-]\d{2,4}",
        r"[12]\d{3}-[12]\d{3}",
        r"v?\d+(?:\.\d{1,3}){1,2}",
        r"\d{1,4}-?\p{L}+",
    ]
)

_CONTEXT_CHARS = 64
_MAX_CONFIDENCE = 1000


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is `known / (known + non_pii + unknown_weight * unknown + 1)` over its
    distinct instances, so duplicate documents add no evidence. An instance counts as known in
    proportion to the confidence of its best pattern that reaches `min_confidence`. Bootstrapping
    stops when an iteration finds no new instances, or after `turns` iterations, which limits
    semantic drift from the seeds. `known_values` can supply extra seeds of any format in a `value` column.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    turns: int = 3
    known_values: DataFrame | None = None


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`: `kind`, `start` and exclusive `end`, in code points.

    Spans are ordered by start, then by `KINDS`. Seeds are the leftmost non-overlapping matches of
    each regex; a match that fails validation is dropped without trying its substrings. Seeds of
    different kinds may overlap, but a discovered `identifier` never overlaps another span. Texts are
    scanned in full, and a null or empty text has no spans. Duplicate rows and rows with a null id
    are handled like any other.
    """
    keyed_docs = docs.select(id_column(), document_key().alias("key"))
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    docs_with_spans = skew_join(
        keyed_docs, _detect_spans(docs, config), ["key"], "left"
    )
    return docs_with_spans.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder for its kind, such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    spans = F.col("spans")
    text = F.col("row.text").cast("string")

    # UTF-32 uses four bytes per code point, so the text can be sliced without scanning from its start.
    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_span(span: Column) -> Column:
            return F.concat(
                slice_text(span["covered"], span["start"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )

        leading_spans = F.filter(spans, lambda span: span["start"] >= span["covered"])
        return F.concat_ws(
            "",
            F.transform(leading_spans, redact_span),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    redacted = F.when(spans.isNull(), text).otherwise(
        let(F.encode(text, "UTF-32"), redact)
    )
    docs_with_spans = skew_join(
        keyed_docs, _detect_spans(docs, config), ["key"], "left"
    )
    return docs_with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _detect_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return sorted spans for each document `key` with PII. `covered` is the maximum end of the preceding spans."""
    mentions = settle(_extract_mentions(docs))
    pii_mentions = skew_join(
        mentions, _bootstrap_instances(mentions, config), ["instance"], "left_semi"
    )
    pii_mentions = pii_mentions.withColumn(
        "covered",
        F.coalesce(
            F.max("end").over(_preceding_rows_window("start", "form")), F.lit(0)
        ),
    )
    span = F.struct(
        "start",
        "form",
        "end",
        "covered",
        F.lit(list(KINDS))[F.col("form")].alias("kind"),
    )
    return pii_mentions.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _preceding_rows_window(*order_cols: Column | str):
    return (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that overlaps no seed. Values and patterns are stored only as hashes."""
    text, value = F.col("text"), F.col("value")
    prefilters = {"email": text.contains("@"), "phone": text.contains("+")}
    matches = [
        F.when(
            prefilters.get(kind, F.lit(True)),
            _extract_matches(text, pattern, kind_index),
        ).otherwise(F.array())
        for kind_index, (kind, pattern) in enumerate(
            (SEED_PATTERNS | {DISCOVERED_KIND: _CANDIDATE_PATTERN}).items()
        )
    ]
    valid_matches = (
        docs.filter(text_column().rlike("[0-9@]"))
        .select(
            document_key().alias("key"), F.make_valid_utf8(text_column()).alias("text")
        )
        .select("key", F.inline(F.concat(*matches)))
        .filter(_passes_validation(F.lit(list(KINDS))[F.col("form")], value))
    )
    is_seed = F.col("form") < len(SEED_PATTERNS)
    mentions = valid_matches.select(
        "key",
        "form",
        "start",
        "end",
        F.xxhash64(value, is_seed).alias("instance"),
        is_seed.alias("is_seed"),
        (~is_seed & value.rlike(f"^(?:{_NON_PII_PATTERN})$")).alias("is_harmless"),
        _extract_patterns(F.col("before"), value, F.col("after")).alias("patterns"),
    ).distinct()
    overlaps_prev_seed = F.max(F.when(is_seed, F.col("end"))).over(
        _preceding_rows_window("start", "form")
    ) > F.col("start")
    overlaps_next_seed = F.min(F.when(is_seed, F.col("start"))).over(
        _preceding_rows_window(F.desc("start"), "form")
    ) < F.col("end")
    mentions = mentions.withColumn(
        "touches_seed", overlaps_prev_seed | overlaps_next_seed
    )
    return mentions.filter("is_seed OR touches_seed IS NOT TRUE").drop("touches_seed")


def _extract_matches(text: Column, pattern: str, kind_index: int) -> Column:
    """Return regex matches with their offsets and context. Offsets are running totals of gap and match lengths."""

    def build_match_structs(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = running_totals(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(kind_index).alias("form"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        build_match_structs,
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, i: Column) -> Column:
            return (
                F.when(i % 2 == 0, digit)
                .otherwise(F.translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        reversed_digits = F.reverse(F.regexp_extract_all(digits, F.lit("[0-9]"), 0))
        return (
            F.aggregate(
                F.transform(reversed_digits, weight_digit),
                F.lit(0),
                lambda acc, x: acc + x,
            )
            % 10
            == 0
        )

    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(12, 19), passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == DISCOVERED_KIND, F.length(value).between(*_CANDIDATE_LENGTHS))
        .otherwise(True)
    )


def _extract_patterns(
    left_context: Column, value: Column, right_context: Column
) -> Column:
    """Hash a mention's patterns: the previous word, the previous two words, the surrounding words and the token shape.

    Punctuation stays attached to its word.
    """
    word_regex = r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++[^\p{L}\p{N}]*+"
    prev_word, prev_bigram = (
        F.regexp_extract(F.lower(left_context), rf"(?:{word_regex}){{{count}}}\z", 0)
        for count in (1, 2)
    )
    next_word = F.regexp_extract(
        F.lower(right_context), r"^[^\p{L}\p{N}]*+[\p{L}\p{N}]++", 0
    )
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}", "a"), r"\p{N}", "9")
    features = {
        "before": [prev_word],
        "two before": [prev_bigram],
        "around": [prev_word, next_word],
        "shape": [shape],
    }
    return F.array_compact(
        F.array(
            *(
                F.when(
                    ~F.array_contains(F.array(*parts), ""),
                    F.xxhash64(F.lit(name), *parts),
                )
                for name, parts in features.items()
            )
        )
    )


def _bootstrap_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the seeds and the instances bootstrapped from them.

    Confidences are integer thousandths, so that sums do not depend on aggregation order.
    """
    edges = settle(
        mentions.select(
            "instance", "is_harmless", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    seeds = mentions.filter("is_seed").select("instance")
    if config.known_values is not None:
        seeds = seeds.union(
            config.known_values.select(
                F.xxhash64(F.col("value").cast("string"), F.lit(False))
            )
        )
    known_instances = settle(
        seeds.distinct().withColumn("confidence", F.lit(_MAX_CONFIDENCE).cast("bigint"))
    )

    for _ in range(config.turns):
        support = F.coalesce("confidence", F.lit(0))
        penalty = F.when(F.col("is_harmless"), _MAX_CONFIDENCE).otherwise(
            F.floor(config.unknown_weight * (_MAX_CONFIDENCE - support))
        )
        accepted_patterns = (
            skew_join(edges, known_instances, ["instance"], "left")
            .groupBy("pattern")
            .agg(
                F.floor(
                    F.sum(support)
                    / (F.sum(support + penalty) + _MAX_CONFIDENCE)
                    * _MAX_CONFIDENCE
                ).alias("confidence")
            )
            .filter(F.col("confidence") >= config.min_confidence * _MAX_CONFIDENCE)
        )
        matched_instances = skew_join(
            edges.filter("NOT is_harmless"), accepted_patterns, ["pattern"]
        ).select(*known_instances.columns)
        prev_count = known_instances.count()
        known_instances = settle(
            known_instances.union(matched_instances)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        if known_instances.count() == prev_count:
            break
    return known_instances
