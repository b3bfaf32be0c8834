"""Detect and redact PII using a single combined regular expression per text.

Findings never overlap. The leftmost match takes precedence; at the same position, patterns are
tried in the given order, then the longest dictionary term, then any digit sequence.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from callaudit.functions.expressions import let, running_totals

# Predicate on a finding's entity type and value that decides whether to redact it.
Policy = Callable[[Column, Column], Column]

# Java regular expressions for PII that can be detected without a dictionary.
EMAIL_ADDRESS = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
URL = r"https?://[^\t-\r\x20<>]+"
IP_ADDRESS = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
PHONE_NUMBER = r"(?:\+1 )?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER = r"\p{Nd}+"
NUMBER_SCORE = 0.38

PLACEHOLDER = r"<[A-Z_]+>"

# An address that does not match at the start of a word cannot match further into it.
EMAIL_FROM_WORD_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))" + EMAIL_ADDRESS

# Java lookbehind uses whole code points only if a supplementary character follows in the pattern.
_NOT_PRECEDED_BY_LETTER = "(?<![\\p{L}\U00010400])"
_NOT_FOLLOWED_BY_LETTER = r"(?!\p{L})"

# Control characters delimit findings. Escape characters already in the input are themselves escaped.
_ESCAPE = "\x1e"
_ESCAPED = "\x1e\x1d"
_START = "\x1e\x02"
_END = "\x1e\x03"


@dataclass(frozen=True)
class Pattern:
    """A regex that detects one entity type regardless of context.

    Every match must contain at least one `hints` character before its first space. If all patterns
    define hints, the scanner skips words without them instead of testing every position.
    """

    entity_type: str
    regex: str
    hints: str | None = None
    score: float | None = None

    def is_exactly(self, text: Column) -> Column:
        return text.rlike(rf"\A(?:{self.regex})\z")


DEFAULT_PATTERNS = (
    Pattern("EMAIL_ADDRESS", EMAIL_FROM_WORD_START, hints="@"),
    Pattern("URL", URL, hints=":"),
    Pattern("IP_ADDRESS", IP_ADDRESS, hints=string.digits),
    Pattern("PHONE_NUMBER", PHONE_NUMBER, hints=string.digits),
    Pattern("DATE_TIME", DATE_TIME, hints=string.digits),
)


@dataclass(frozen=True)
class TermDictionary:
    """The terms to match in a row, as a sorted array of `entry` structs.

    `first_characters` and `last_characters` cover the terms of all rows. A term must not fully
    match any pattern.
    """

    entries: Column
    first_characters: str
    last_characters: str

    @staticmethod
    def entry() -> Column:
        """Build a struct of `term`, `entity_type` and a term `regex` that cannot match into a placeholder."""
        escaped_term = F.regexp_replace("term", r"[\p{Punct}&&[^<]]", r"\\$0")
        return F.struct(
            "term",
            "entity_type",
            F.replace(escaped_term, F.lit("<"), F.lit(f"(?!{PLACEHOLDER})<")).alias(
                "regex"
            ),
        )

    @classmethod
    def empty(cls) -> TermDictionary:
        return cls(
            F.array().cast(
                "array<struct<term: string, entity_type: string, regex: string>>"
            ),
            "",
            "",
        )

    @property
    def regex(self) -> Column:
        """A regex that matches the longest term, since reverse order puts terms before their prefixes."""
        return F.concat_ws("|", F.reverse(self.entries["regex"]), F.lit("(?!)"))

    def entity_type(self, value: Column) -> Column:
        """Return the first entity type, in sort order, listed for `value`."""
        return F.get(
            self.entries, F.array_position(self.entries["term"], value).cast("int") - 1
        )["entity_type"]


@dataclass(frozen=True)
class PiiScanner:
    """Column expressions for PII detection and redaction that reuse the segments from `pieces`.

    Each segment holds a finding's `value` and `entity_type` and the text `before` it. Trailing
    segments have an empty value and a null type.
    """

    dictionary: TermDictionary
    patterns: Sequence[Pattern] = DEFAULT_PATTERNS
    policy: Policy | None = None

    def has_finding(self, text: Column) -> Column:
        """Check for any finding. Much cheaper than `pieces`, so useful when most texts have no PII."""
        return F.regexp_like(
            text, F.concat(F.lit(rf"\A{self._gap()}(?:"), self._finding(), F.lit(")"))
        )

    def pieces(self, text: Column) -> Column:
        def build_segment(before: Column, value: Column, entity_type: Column) -> Column:
            return F.struct(
                before.alias("before"),
                value.alias("value"),
                entity_type.alias("entity_type"),
            )

        def extract_field(part: Column, side: int) -> Column:
            return F.replace(
                F.substring_index(part, _START, side), F.lit(_ESCAPED), F.lit(_ESCAPE)
            )

        def escape_markers(value: Column) -> Column:
            return F.replace(value, F.lit(_ESCAPE), F.lit(_ESCAPED))

        regex = F.concat(
            F.lit(rf"(?!\z)({self._gap()})("),
            escape_markers(self._finding()),
            F.lit(r"|\z)"),
        )
        parts = F.split(
            F.regexp_replace(escape_markers(text), regex, F.lit(f"$1{_START}$2{_END}")),
            _END,
        )
        return F.transform(
            parts,
            lambda part: let(
                extract_field(part, -1),
                lambda value: build_segment(
                    extract_field(part, 1), value, self._entity_type(value)
                ),
            ),
        )

    def is_replaced(self, segment: Column) -> Column:
        is_finding = segment["entity_type"].isNotNull()
        return (
            is_finding & self.policy(segment["entity_type"], segment["value"])
            if self.policy
            else is_finding
        )

    def findings(self, segments: Column) -> Column:
        """Return the segments that the policy selects for redaction."""
        return F.filter(segments, lambda segment: self.is_replaced(segment))

    def spans(self, segments: Column, keep_values: bool = False) -> Column:
        """Return the findings with zero-based, end-exclusive code point offsets."""

        def build_span(segment: Column, end: Column) -> Column:
            span = F.struct(
                (end - F.length(segment["value"])).alias("start_pos"),
                end.alias("end_pos"),
                segment["entity_type"].alias("entity_type"),
                self._score(segment["entity_type"]).alias("score"),
                F.when(F.lit(keep_values), segment["value"]).alias("value"),
            )
            return F.when(self.is_replaced(segment), span)

        ends = running_totals(
            F.transform(
                segments, lambda seg: F.length(seg["before"]) + F.length(seg["value"])
            )
        )
        return F.array_compact(F.zip_with(segments, ends, build_span))

    def replaced(self, segments: Column) -> Column:
        """Apply one redaction pass, replacing each finding with an `<ENTITY_TYPE>` placeholder."""

        def render_segment(seg: Column) -> Column:
            masked = F.concat_ws(
                "", seg["before"], F.lit("<"), seg["entity_type"], F.lit(">")
            )
            return F.when(self.is_replaced(seg), masked).otherwise(
                F.concat_ws("", seg["before"], seg["value"])
            )

        return F.array_join(F.transform(segments, render_segment), "")

    def redacted(self, segments: Column) -> Column:
        """Redact repeatedly until no findings remain, since replacing a URL can expose an adjacent name.

        Only dictionary terms depend on context, so each additional pass removes at least one term.
        """

        def make_state(text: Column, is_done: Column) -> Column:
            return F.struct(text.alias("text"), is_done.alias("is_done"))

        def rescan(acc: Column, _: Column) -> Column:
            updated = let(
                self.replaced(self.pieces(acc["text"])),
                lambda text: make_state(text, text == acc["text"]),
            )
            return F.when(acc["is_done"], acc).otherwise(updated)

        def redact_until_stable(text: Column) -> Column:
            term_matches = F.regexp_extract_all(
                text, F.concat(F.lit("(?="), self.dictionary.regex, F.lit(")")), 0
            )
            final_text = F.aggregate(
                term_matches, make_state(text, F.lit(False)), rescan
            )["text"]
            return F.when(
                text.rlike(self._term_beside_placeholder()), final_text
            ).otherwise(text)

        return let(self.replaced(segments), redact_until_stable)

    def _gap(self) -> str:
        """Build a lazy regex that skips words without hints, whole placeholders or single characters."""
        alternatives = [PLACEHOLDER, "(?s:.)"]
        hints = [pattern.hints for pattern in self.patterns] + [
            self.dictionary.first_characters,
            string.digits,
        ]
        if None not in hints and " " not in "".join(hints):
            non_hint_class = build_char_class(
                sorted(set(string.printable) - set("".join(hints)) - {"<"})
            )
            alternatives.insert(0, f" {non_hint_class}*(?= )")
        return f"(?>{'|'.join(alternatives)})*?"

    def _finding(self) -> Column:
        alternatives = "".join(f"(?:{pattern.regex})|" for pattern in self.patterns)
        prefix = f"{alternatives}{_NOT_PRECEDED_BY_LETTER}(?:"
        suffix = f"){_NOT_FOLLOWED_BY_LETTER}|{NUMBER}"
        return F.concat(F.lit(prefix), self.dictionary.regex, F.lit(suffix))

    def _term_beside_placeholder(self) -> str:
        first_chars = self.dictionary.first_characters
        last_chars = self.dictionary.last_characters
        return f"[<>](?:(?<={build_char_class(last_chars)}<)|(?<=>){build_char_class(first_chars)})"

    def _entity_type(self, value: Column) -> Column:
        pattern_types = [
            F.when(pattern.is_exactly(value), pattern.entity_type)
            for pattern in self.patterns
        ]
        return F.when(
            value != "",
            F.coalesce(
                self.dictionary.entity_type(value), *pattern_types, F.lit("NUMBER")
            ),
        )

    def _score(self, entity_type: Column) -> Column:
        scores = {"NUMBER": NUMBER_SCORE} | {
            p.entity_type: p.score for p in self.patterns if p.score is not None
        }
        return F.coalesce(
            *[
                F.when(entity_type == type_name, score)
                for type_name, score in scores.items()
            ]
        )


def extract_email_addresses(text: Column | str) -> Column:
    """Extract all email addresses from the text, lowercased."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(EMAIL_FROM_WORD_START), 0),
        lambda email: F.lower(email),
    )


def extract_phone_numbers(text: Column | str) -> Column:
    """Extract all phone numbers from the text, normalized to their last ten digits."""
    matches = F.regexp_extract_all(text, F.lit(f"(?=[+(0-9]){PHONE_NUMBER}"), 0)
    return F.transform(
        matches,
        lambda number: F.right(F.regexp_replace(number, "[^0-9]+", ""), F.lit(10)),
    )


def _escape(text: Iterable[str]) -> str:
    return "".join("\\" + char if char in string.punctuation else char for char in text)


def build_char_class(characters: Sequence[str]) -> str:
    """Build a character class that lists every member, so Java can test it with one table lookup."""
    return f"[{_escape(characters)}]" if characters else "(?!)"
