"""Column expressions for text and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WORD = r"(?U)\S+"


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a tag, side or status for comparison."""
    return F.lower(F.trim(text))


def strip_white_space(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.array_size(words(text)).cast("bigint")


def first_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name up to its first dot, which is a call's audio ID."""
    return F.substring_index(file_name(path), ".", 1)


def file_extension(path: Column | str) -> Column:
    """Return the lowercased extension after the last dot, or an empty string if there is none."""
    name = file_name(path)
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("")
