"""Word, shingle and hash columns shared by the text operators.

A word is a run of characters other than ASCII white space.  All columns treat
a null text as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, with '' for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """array<string> of the words of `text`, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_hashes(words_column: Column) -> Column:
    """array<bigint>: a 64-bit hash of each word."""
    return F.transform(words_column, lambda word: F.xxhash64(word))


def windows(hashes: str, size: int, step: int = 1) -> Column:
    """array<bigint>: a hash of each run of `size` neighbours in array column `hashes`,
    or of every `step`-th one.

    A shorter, non-empty array gives one window over all it has; an empty one
    gives none.
    """
    run = ", ".join(f"get({hashes}, window_at + {k})" for k in range(size))
    return F.expr(
        f"CASE WHEN size({hashes}) = 0 THEN CAST(array() AS array<bigint>)"
        f" ELSE transform(sequence(0, greatest(size({hashes}) - {size}, 0), {step}), window_at -> xxhash64({run})) END")
