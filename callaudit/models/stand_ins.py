"""Stub models for running the jobs without a real model or service. Not suitable for production audits."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callaudit.models.entities import Span, Tagger
from callaudit.models.evaluators import BatchModel, RuleEvaluator
from callaudit.models.hosted import Client
from callaudit.models.speech import Recognizer

WAV_HEADER_BYTES = 44

# Patterns for spoken dates, and for capitalized words after phrases that introduce a person or a place.
_DAYS = (
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|[Yy]esterday|[Tt]omorrow"
)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_NAME = r"([A-Z][^\W\d_]+(?: [A-Z][^\W\d_]+)?)"
_CUES = {
    "DATE_TIME": rf"\b({_DAYS}|(?:{_MONTHS}) \d+(?:st|nd|rd|th)?|\d+(?:st|nd|rd|th)? (?:of )?(?:{_MONTHS}))\b",
    "PERSON": rf"(?:name is|this is|I am|colleague|partner|According to|transfer to) {_NAME}",
    "LOCATION": rf"(?:live in|moved to|calling from) {_NAME}",
}


def tag_is_spoken(text: Column, tag: Column, _: Column) -> tuple[Column, Column]:
    """Return a status and summary: 'Yes' if the text contains the tag, with underscores replaced by spaces."""
    phrase = F.replace(tag, F.lit("_"), F.lit(" "))
    return F.when(text.contains(phrase), "Yes").otherwise("No"), F.concat(
        F.lit("Listened for: "), phrase
    )


keyword_evaluator = RuleEvaluator(tag_is_spoken)


def _evaluate_by_tag_match(
    text: str, tags: Iterable[str]
) -> dict[str, tuple[str, str]]:
    text = text.lower()
    return {
        tag: ("Yes" if tag.replace("_", " ") in text else "No", "Listened for the tag.")
        for tag in tags
    }


def keyword_model() -> BatchModel:
    """Return a stub batch model that uses the same keyword matching as `tag_is_spoken`."""
    return lambda batch: [
        _evaluate_by_tag_match(req["call_text"], (q["tag"] for q in req["questions"]))
        for req in batch
    ]


def keyword_client() -> Client:
    """Return a stub hosted-model client that uses the same keyword matching as `tag_is_spoken`."""

    def respond(_model: str, message: str, _timeout: int) -> str:
        questions, _, transcript = message.partition("Questions:\n")[2].partition(
            "\n\nTranscript:\n"
        )
        answers = _evaluate_by_tag_match(
            transcript, (line.partition(": ")[0] for line in questions.split("\n"))
        )
        return json.dumps(
            {
                tag: {"result": f'{{"Status": "{status}", "Summary": "{summary}"}}'}
                for tag, (status, summary) in answers.items()
            }
        )

    return respond


def header_recognizer(locale: str, _custom_model: str | None) -> Recognizer:
    """Return a stub recognizer that reads only the WAV header and emits one placeholder phrase per channel."""

    def recognize(content: bytes | None) -> list[str]:
        if (
            len(content or b"") < WAV_HEADER_BYTES
            or content[:4] != b"RIFF"
            or content[8:12] != b"WAVE"
        ):
            raise ValueError("The recording is not a WAV file")
        return [f"Speech in {locale}"] * int.from_bytes(content[22:24], "little")

    return recognize


def cue_tagger() -> Tagger:
    """Return a regex tagger that detects spoken dates, and names that follow a cue phrase."""
    patterns = {entity_type: re.compile(regex) for entity_type, regex in _CUES.items()}

    def tag_entities(texts: Sequence[str]) -> list[list[Span]]:
        return [
            [
                (*match.span(1), label, 0.85)
                for label, pattern in patterns.items()
                for match in pattern.finditer(text)
            ]
            for text in texts
        ]

    return tag_entities
