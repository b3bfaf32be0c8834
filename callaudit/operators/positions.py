"""Flag stored rows by file and row index.

A key-only join identifies the rows. Each position is encoded as one bit, so the bitmasks can be
broadcast to a second scan of the same files without shuffling the text columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_COLUMNS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_row_no": "_metadata.row_index",
}

_WORD_INDEX_EXPR = "_row_no DIV 64"
_BIT_INDEX_EXPR = "CAST(_row_no % 64 AS INT)"


def pack_flags(
    rows: DataFrame, flags: Collection[str], group_cols: Sequence[str]
) -> DataFrame:
    """Pack each `flags` column into a bitmask per `group_cols`, file and 64-row block, omitting unflagged blocks."""
    masks = [
        F.bit_or(
            F.when(F.col(flag), F.expr(f"shiftleft(1L, {_BIT_INDEX_EXPR})"))
        ).alias(flag)
        for flag in flags
    ]
    return (
        rows.groupBy(*group_cols, "_file", F.expr(_WORD_INDEX_EXPR).alias("_word"))
        .agg(*masks)
        .dropna("all", subset=list(flags))
    )


def merge_masks(masks: DataFrame, flags: Collection[str]) -> DataFrame:
    """Merge the bitmasks from `pack_flags` across groups with a bitwise OR."""
    return masks.groupBy("_file", "_word").agg(
        *[F.bit_or(flag).alias(flag) for flag in flags]
    )


def unpack_flags(
    rows: DataFrame, masks: DataFrame, flags: Collection[str]
) -> DataFrame:
    """Replace each row's position columns with the `flags` decoded from the merged `masks`."""
    joined = rows.withColumn("_word", F.expr(_WORD_INDEX_EXPR)).join(
        masks, ["_file", "_word"], "left"
    )
    flagged = joined.withColumns(
        {flag: F.getbit(flag, F.expr(_BIT_INDEX_EXPR)).eqNullSafe(1) for flag in flags}
    )
    return flagged.drop("_word", *POSITION_COLUMNS)
