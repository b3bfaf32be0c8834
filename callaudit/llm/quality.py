"""Rule-based document quality filtering, backed by a metrics table that is written once and serves any policy.

The table holds each document's metrics and one failure bit per rule. A policy is a bitmask over
those bits, so changing the policy or running a rule ablation never rescans the text.
This module uses only native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.functions.expressions import let
from callaudit.llm.corpus import id_column, text_column
from callaudit.session import materialize_parquet

# Failure condition for each rule. A rule's position determines its bit, so this mapping is append-only.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "unfinished_lines": "n_lines >= 5 AND 100 * n_finished_lines < 12 * n_lines",
    "insults": "n_insults > 0",
}

# Blocklist of common English insults.
INSULTS = (
    "clown",
    "disgusting",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics table rows that pass this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask) == 0


MINIMAL = QualityPolicy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *MINIMAL.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "unfinished_lines",
    ),
)
STRICT = QualityPolicy("strict-1", (*STANDARD.rules, "insults"))


def write_quality_metrics(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write and return each row's `doc_id`, metrics and `failed_bits`. If given, `output_dir` must be a new directory.

    `word_chars` counts the code points in words, and `n_symbols` counts the characters `#*$%&|<>`.
    Lines are split on line feeds and blank lines are ignored; `n_dup_lines` counts those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by any trigram that repeats within the text.

    Each row is measured independently and in full, so duplicate rows and null ids need no special
    handling. A null or empty text scores 0 on every metric and fails only `too_short`.
    """
    text = F.col("text")
    split_docs = docs.select(id_column(), text_column()).select(
        "*",
        F.array_remove(F.split(text, f"[{_SPACE}]"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
    )
    # Strip lowercase letters and whitespace, so that the character class counts scan only the few characters left.
    split_docs = split_docs.withColumn(
        "marks", F.regexp_replace(text, rf"[a-z{_SPACE}\p{{Ll}}]++", "")
    )
    word_chars = F.length(F.concat_ws("", "words"))
    line_ends = F.transform(
        "lines", lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1))
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count("marks", F.lit("[#*$%&|<>]")),
        "n_letters": word_chars - F.regexp_count("marks", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("marks", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_finished_lines": F.regexp_count(
            F.concat_ws("", line_ends), F.lit("[.!?…。！？\"'”’»)]")
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_insults": _match_insults(text),
    }
    metrics = split_docs.select(
        "doc_id",
        *(value.cast("bigint").alias(name) for name, value in metric_exprs.items()),
    )
    failed_bits_sql = " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return materialize_parquet(
        metrics.withColumn("failed_bits", F.expr(failed_bits_sql)), output_dir
    )


def failed_rules() -> Column:
    """Decode `failed_bits` into an array of the names of the failed rules."""
    return F.filter(
        F.lit(list(RULES)), lambda _, bit: F.getbit("failed_bits", bit) == 1
    )


def compute_rule_ablations(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    """For each `rule`, count the rows that fail it and the rows the policy would keep if only that rule were toggled.

    Returns no rows if `metrics` is empty.
    """
    counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    counts = counts.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("position", "rule")
    )
    bit = F.expr("shiftleft(1L, position)")
    mask = F.lit(policy.mask)

    def sum_passing(rule_mask: Column, count_col: str) -> Column:
        return F.sum(
            F.when(
                F.col("failed_bits").bitwiseAND(rule_mask) == 0, F.col(count_col)
            ).otherwise(0)
        )

    enabled = (bit.bitwiseAND(mask) != 0).alias("enabled")
    return counts.groupBy(F.lit(policy.version).alias("policy"), "rule", enabled).agg(
        (F.sum("n_docs") - sum_passing(bit, "n_docs")).alias("docs_failed"),
        sum_passing(mask, "n_docs").alias("docs_kept"),
        sum_passing(mask.bitwiseXOR(bit), "n_docs").alias("docs_kept_if_toggled"),
        sum_passing(mask.bitwiseXOR(bit), "n_words").alias("words_kept_if_toggled"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorts the trigrams by hash to find the few candidate duplicates, then sorts those by text to verify them.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def find_duplicates(entries: Column, key_fn) -> Column:
        def make_duplicate_predicate(sorted_entries: Column):
            return lambda entry, i: (
                key_fn(entry) == key_fn(F.get(sorted_entries, i + 1))
            ) | (key_fn(entry) == key_fn(F.get(sorted_entries, i - 1)))

        return let(
            F.sort_array(entries),
            lambda sorted_entries: F.filter(
                sorted_entries, make_duplicate_predicate(sorted_entries)
            ),
        )

    # Pack each trigram's position into the low 32 bits, because primitive values sort fastest.
    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos,
    )
    candidate_positions = F.transform(
        find_duplicates(packed_hashes, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
    )
    candidate_trigrams = F.transform(
        candidate_positions,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("at")
        ),
    )
    repeated_trigrams = find_duplicates(candidate_trigrams, lambda entry: entry["run"])
    covered_positions = F.flatten(
        F.transform(
            repeated_trigrams, lambda entry: F.sequence(entry["at"], entry["at"] + 2)
        )
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _match_insults(text: Column) -> Column:
    """Count blocklist matches. Prefilters on the terms' suffixes, since substring search is much faster than the regex."""
    may_match = F.lit(False)
    for term in INSULTS:
        may_match |= text.contains(term[1:]) | text.contains(term[1:].upper())
    return F.when(
        may_match, F.regexp_count(text, F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"))
    ).otherwise(0)
