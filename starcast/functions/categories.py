"""Category text functions.

A business's categories are one string joined by ', '.  Tokens are taken as
they are: no trimming and no case folding, so 'Bars ' and 'bars' are not 'Bars'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "
NO_CATEGORY = "noCategory"
N_FLAGS = 5


def split_categories(categories: Column) -> Column:
    """Tokens in order, repeats kept; '' gives one empty token, null stays null.

    The separator has no regular-expression meta characters, and a limit of -1
    keeps trailing empty tokens.
    """
    return F.split(categories, SEPARATOR, -1)


def _vocabulary_array(vocabulary: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in vocabulary]).cast("array<string>")


def restrict_categories(categories: Column, vocabulary: Sequence[str]) -> Column:
    """Vocabulary tokens in their order, repeats kept, joined by ','.

    Null categories give 'noCategory'; a list with no vocabulary token gives ''.
    """
    vocab = _vocabulary_array(vocabulary)
    kept = F.filter(split_categories(categories), lambda t: F.array_contains(vocab, t))
    return F.when(categories.isNull(), F.lit(NO_CATEGORY)).otherwise(F.array_join(kept, ","))


def category_flag(categories: Column, token: str) -> Column:
    """1 if `token` is one of the categories' tokens, else 0 (null gives 0)."""
    hit = F.array_contains(split_categories(categories), F.lit(token))
    return F.coalesce(hit, F.lit(False)).cast("int")


def multi_hot_categories(categories: Column, vocabulary: Sequence[str],
                         prefix: str = "cat_") -> list[Column]:
    """One 0/1 column per vocabulary entry, in ascending code-point order.

    Flag columns are named by position (cat_0 ...), never by the token, since
    tokens are case-sensitive and column names are not.  A vocabulary of fewer
    than N_FLAGS tokens leaves the last flags 0.
    """
    flags = [category_flag(categories, token) for token in sorted(vocabulary)]
    flags += [F.lit(0)] * (N_FLAGS - len(flags))
    return [flag.alias(f"{prefix}{k}") for k, flag in enumerate(flags)]
