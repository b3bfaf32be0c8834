"""Detect and redact PII in call and verdict tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from callaudit.functions import pii
from callaudit.functions.expressions import let
from callaudit.models.entities import EntityModel
from callaudit.operators.accounts import list_parameter, get_stage_settings
from callaudit.operators.audit_log import Stage
from callaudit.operators.keyed import current_scripts, filter_current_rows, skew_join
from callaudit.schemas import SIDES, TEXT_COLUMNS

# Filler words that look like names but are never treated as names.
FILLER_WORDS = ("Mm",)

# Length of the term prefix used as the dictionary join key.
_HEAD_LENGTH = 4

# Callback that builds a result column from the segments of one scanned text.
Reader = Callable[[pii.PiiScanner, Column], Column]


@dataclass(frozen=True)
class Redactor:
    """PII detection rules and redaction policy.

    `terms` holds the `term` and `entity_type` of names, places and groups. `entities` and
    `allow_list` restrict what is replaced; other findings are left intact. With `accounts`, each
    row's account settings restrict it further. An `entity_model` adds its own findings.

    The dictionary is joined to the texts, and each text is then scanned only for its matching terms,
    so the dictionary can be arbitrarily large.
    """

    terms: DataFrame | None = None
    patterns: Sequence[pii.Pattern] = pii.DEFAULT_PATTERNS
    entities: Collection[str] | None = None
    allow_list: Collection[str] = ()
    accounts: DataFrame | None = None
    entity_model: EntityModel | None = None

    def scan(
        self,
        rows: DataFrame,
        text_cols: Sequence[str],
        output_col: str,
        reader: Reader,
        skip_clean: bool = False,
    ) -> DataFrame:
        """Add the array column `output_col` with `reader(scanner, segments)` for each of `text_cols`.

        With `skip_clean`, rows without findings may be filtered out early.
        """
        prepared, dictionary = (
            (rows, pii.TermDictionary.empty())
            if self.terms is None
            else self._join_terms(rows, text_cols)
        )
        if self.accounts is not None:
            policies = get_stage_settings(self.accounts, Stage.REDACT).select(
                "account_id",
                list_parameter("entities").alias("_entities"),
                list_parameter("allow_list").alias("_allowed"),
            )
            prepared = skew_join(prepared, policies, ["account_id"], "left")
        has_policy = (
            self.allow_list or self.entities is not None or self.accounts is not None
        )
        scanner = pii.PiiScanner(
            dictionary, self.patterns, self._is_replaced if has_policy else None
        )

        segments = F.transform(F.array(*text_cols), lambda text: scanner.pieces(text))
        if self.entity_model is not None:
            # Spark cannot pass nested lambdas to a UDF; a generator turns them into a plain column.
            prepared = prepared.withColumn("_pieces", F.explode(F.array(segments)))
            segments = self.entity_model.overlay(F.col("_pieces"))
        elif skip_clean:
            prepared = prepared.filter(
                reduce(or_, [scanner.has_finding(F.col(name)) for name in text_cols])
            )
        return prepared.select(
            *rows.columns,
            F.transform(
                segments, lambda text_segments: reader(scanner, text_segments)
            ).alias(output_col),
        )

    def _is_replaced(self, entity_type: Column, value: Column) -> Column:
        is_replaced = ~value.isin(list(self.allow_list))
        if self.entities is not None:
            is_replaced &= entity_type.isin(list(self.entities))
        if self.accounts is not None:
            is_replaced &= ~F.array_contains("_entities", entity_type).eqNullSafe(False)
            is_replaced &= ~F.array_contains("_allowed", value).eqNullSafe(True)
        return is_replaced

    @cached_property
    def _entries(self) -> DataFrame:
        term = F.col("term")
        valid_terms = self.terms.filter(
            ~reduce(
                or_,
                [p.is_exactly(term) for p in self.patterns],
                term.isin("", *FILLER_WORDS),
            )
        )
        return valid_terms.select(
            "term",
            F.substring(term, 1, _HEAD_LENGTH).alias("head"),
            pii.TermDictionary.entry().alias("entry"),
        )

    @cached_property
    def _alphabet(self) -> Row:
        """The maximum term length, the distinct prefix lengths, and the terms' first and last characters."""
        return self._entries.agg(
            F.zeroifnull(F.max(F.length("term"))),
            F.collect_set(F.length("head")),
            *[
                F.array_join(F.collect_set(F.substring("term", position, 1)), "")
                for position in (1, -1)
            ],
        ).first()

    def _join_terms(
        self, rows: DataFrame, text_cols: Sequence[str]
    ) -> tuple[DataFrame, pii.TermDictionary]:
        """Attach matching dictionary entries to each row, using a prefix join at each candidate start position."""
        max_length, prefix_lengths, first_chars, last_chars = self._alphabet
        text = F.concat_ws(" ", *text_cols)
        candidates = F.regexp_extract_all(
            text,
            F.lit(f"(?s)(?=({pii.build_char_class(first_chars)}.{{0,{max_length}}}))"),
        )
        prefixes = F.array(
            *[F.substring("start", 1, length) for length in prefix_lengths or [1]]
        )
        hashed = rows.withColumn("_text_hash", F.xxhash64(text))
        matches = (
            hashed.select("_text_hash", F.explode_outer(candidates).alias("start"))
            .select("*", F.explode(prefixes).alias("head"))
            .join(self._entries, "head")
            .filter(F.col("start").startswith(F.col("term")))
        )
        terms_per_text = matches.groupBy("_text_hash").agg(
            F.sort_array(F.collect_set("entry")).alias("_terms")
        )
        dictionary = pii.TermDictionary(
            F.coalesce("_terms", F.array()), first_chars, last_chars
        )
        return skew_join(hashed, terms_per_text, ["_text_hash"], "left"), dictionary


def is_pending_redaction() -> Column:
    return ~F.col("is_error") & ~F.col("is_redacted")


def filter_pending_redaction(scripts: DataFrame) -> DataFrame:
    """Return the current scripts that have no error and have not been redacted."""
    return filter_current_rows(scripts, current_scripts, is_pending_redaction())


def side_name(index: Column | str) -> Column:
    """Map an index into `TEXT_COLUMNS` to its side of the call (agent or customer)."""
    return F.get(F.lit(list(SIDES)), index)


def detect_pii(
    calls: DataFrame, redactor: Redactor, keep_values: bool = False
) -> DataFrame:
    """Return one row per finding with its side, position and type. Include raw values only if `keep_values` is set."""
    other_cols = [name for name in calls.columns if name not in TEXT_COLUMNS]
    return (
        redactor.scan(
            calls,
            TEXT_COLUMNS,
            "sides",
            lambda scanner, segments: scanner.spans(segments, keep_values),
        )
        .select(*other_cols, F.posexplode_outer("sides").alias("side_no", "spans"))
        .select(*other_cols, side_name("side_no").alias("side"), F.inline("spans"))
    )


def redact_calls(
    scripts: DataFrame,
    redactor: Redactor,
    run_time: Column,
    with_trail: bool = False,
    keep_values: bool = False,
) -> DataFrame:
    """Redact both sides independently. A null side fails: it gets empty text and a false redaction flag.

    `with_trail` adds the first scan's `findings` for the PII audit trail.
    """

    def redact_side(scanner: pii.PiiScanner, segments: Column) -> Column:
        spans = (
            [scanner.spans(segments, keep_values).alias("spans")] if with_trail else []
        )
        return F.struct(scanner.redacted(segments).alias("text"), *spans)

    def extract_findings(side: Column, index: Column) -> Column:
        return F.transform(
            F.coalesce(side["spans"], F.array()),
            lambda span: span.withField("side", side_name(index)),
        )

    columns = {"is_evaluated": F.lit(False), "redacted_at": run_time}
    for index, side in enumerate(SIDES):
        columns[f"{side}_text"] = F.coalesce(F.col("_sides")[index]["text"], F.lit(""))
        columns[f"is_{side}_redacted"] = F.col(f"{side}_text").isNotNull()
    if with_trail:
        columns["findings"] = F.flatten(F.transform("_sides", extract_findings))
    return (
        redactor.scan(scripts, TEXT_COLUMNS, "_sides", redact_side)
        .withColumns(columns)
        .drop("_sides")
    )


def redact_single_pass(calls: DataFrame, redactor: Redactor) -> DataFrame:
    """Redact both sides in one pass, counting the findings that were replaced and those the policy kept."""

    def redact_and_count(scanner: pii.PiiScanner, segments: Column) -> Column:
        allowed_findings = F.filter(
            segments,
            lambda segment: segment["entity_type"].isNotNull()
            & ~scanner.is_replaced(segment),
        )
        return F.struct(
            scanner.replaced(segments).alias("text"),
            F.zeroifnull(F.array_size(scanner.findings(segments)))
            .cast("bigint")
            .alias("n_replaced"),
            F.zeroifnull(F.array_size(allowed_findings)).cast("bigint").alias("n_kept"),
        )

    agent = F.col("_sides")[0]
    customer = F.col("_sides")[1]
    return (
        redactor.scan(calls, TEXT_COLUMNS, "_sides", redact_and_count)
        .withColumns(
            {
                "agent_text": agent["text"],
                "customer_text": customer["text"],
                "n_replaced": agent["n_replaced"] + customer["n_replaced"],
                "n_kept": agent["n_kept"] + customer["n_kept"],
            }
        )
        .drop("_sides")
    )


def find_leaks(
    rows: DataFrame, text_cols: Sequence[str], redactor: Redactor
) -> DataFrame:
    """Return the rows that contain PII, with a `leaks` array.

    The array has one entry per text column: a summary of its findings and its redacted text, or null if it is clean.
    """

    def detect_leaks(scanner: pii.PiiScanner, segments: Column) -> Column:
        def summarize_leaks(entity_types: Column) -> Column:
            return F.when(
                F.array_size(entity_types) > 0,
                F.struct(
                    F.array_size(entity_types).cast("bigint").alias("n_leaks"),
                    F.sort_array(F.array_distinct(entity_types)).alias("entity_types"),
                    scanner.redacted(segments).alias("repaired_text"),
                ),
            )

        return let(scanner.findings(segments)["entity_type"], summarize_leaks)

    # Filter with a generator: a `where` predicate would be pushed down and evaluate the PII scan twice.
    nonempty_leaks = F.filter(
        F.array("leaks"), lambda leaks: F.exists(leaks, lambda leak: leak.isNotNull())
    )
    scanned = redactor.scan(rows, text_cols, "leaks", detect_leaks, skip_clean=True)
    return scanned.select(*rows.columns, F.explode(nonempty_leaks).alias("leaks"))


def redact_summaries(verdicts: DataFrame, redactor: Redactor) -> DataFrame:
    """Return the verdicts whose summary contains PII, with the summary redacted."""
    leak = F.col("leaks")[0]
    return find_leaks(verdicts, ["summary"], redactor).select(
        "verdict_id",
        "script_id",
        leak["n_leaks"].alias("n_findings"),
        leak["repaired_text"].alias("summary"),
    )


def summarize_pii_exposure(scripts: DataFrame, redactor: Redactor) -> DataFrame:
    """Count PII findings per account, month, side and entity type. Raw values are never returned."""
    monthly_key = ["account_id", "period"]
    group_cols = [*monthly_key, "side", "entity_type"]
    calls = current_scripts(scripts, *monthly_key, *TEXT_COLUMNS)

    def extract_findings(scanner: pii.PiiScanner, segments: Column) -> Column:
        def append_call_markers(findings: Column) -> Column:
            # Append one null-valued entry per entity type, used to count the calls that contain it.
            entity_types = F.concat(
                findings["entity_type"], F.array_distinct(findings["entity_type"])
            )
            return F.arrays_zip(
                entity_types.alias("entity_type"), findings["value"].alias("value")
            )

        return let(scanner.findings(segments), append_call_markers).cast(
            "array<struct<entity_type: string, value: string>>"
        )

    per_value = (
        redactor.scan(calls, TEXT_COLUMNS, "sides", extract_findings)
        .select(*monthly_key, F.posexplode_outer("sides").alias("side_no", "found"))
        .select(*monthly_key, side_name("side_no").alias("side"), F.inline("found"))
        .groupBy(*group_cols, "value")
        .count()
    )
    per_type = per_value.groupBy(*group_cols).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("n_findings"),
        F.count("value").alias("n_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_calls"),
    )
    totals = calls.groupBy(*monthly_key).agg(F.count("*").alias("all_calls"))
    share = F.col("n_calls") / F.col("all_calls")
    return (
        per_type.join(totals, monthly_key)
        .withColumn("call_share", share)
        .drop("all_calls")
    )
