"""Helpers for building nested column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def first_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(items, condition), 0)


def last_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.try_element_at(F.filter(items, condition), F.lit(-1))


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an int array, built in chunks because each append copies the array."""

    def cumulative_sum(values: Column) -> Column:
        def append_chunk(totals: Column, start: Column) -> Column:
            def append_total(chunk: Column, number: Column) -> Column:
                previous_total = F.coalesce(
                    F.try_element_at(chunk, F.lit(-1)),
                    F.try_element_at(totals, F.lit(-1)),
                    F.lit(0),
                )
                return F.flatten(F.array(chunk, F.array(previous_total + number)))

            return F.flatten(
                F.array(
                    totals,
                    F.aggregate(
                        F.slice(values, start + 1, _CHUNK_SIZE),
                        empty_array,
                        append_total,
                    ),
                )
            )

        empty_array = F.array().cast("array<int>")
        return F.aggregate(
            F.sequence(F.lit(0), F.array_size(values), F.lit(_CHUNK_SIZE)),
            empty_array,
            append_chunk,
        )

    return let(numbers, cumulative_sum)


def stable_id(*parts: Column | str) -> Column:
    """Return a deterministic 128-bit hex digest, so retries produce the same ID. Pass timestamps as numbers."""
    string_parts = [column(part).cast("string") for part in parts]
    # Prefix the lengths to make part boundaries unambiguous and distinguish null from an empty string.
    return F.md5(
        F.concat_ws(
            ":",
            *[F.coalesce(F.octet_length(part), F.lit(-1)) for part in string_parts],
            *string_parts,
        )
    )
