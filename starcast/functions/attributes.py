"""Reading business attributes and user flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREDIT_CARD_KEY = "BusinessAcceptsCreditCards"


def attribute_lookup(attributes: Column, key: str = CREDIT_CARD_KEY) -> Column:
    """The text under `key`; 'False' when the whole object is null, and null
    when the key is absent or holds null.  The key match is exact."""
    return (F.when(attributes.isNull(), F.lit("False"))
            .otherwise(F.try_element_at(attributes, F.lit(key))))


def credit_card_flag(attributes: Column, key: str = CREDIT_CARD_KEY) -> Column:
    """1 only for the exact text 'True'; 'true', 'False', null and absent give 0."""
    return F.coalesce(attribute_lookup(attributes, key) == F.lit("True"), F.lit(False)).cast("int")


def elite_flag(elite: Column, absent_values: tuple[str, ...] = ()) -> Column:
    """1 when the elite text is present, whatever it holds ('' and 'None' too).

    `absent_values` names texts that should count as absent instead.
    """
    present = elite.isNotNull()
    if absent_values:
        present = present & ~elite.isin(*absent_values)
    return present.cast("int")


def friends_count(friends: Column) -> Column:
    """Entries of a ', '-joined friends list; null, '' and 'None' give 0."""
    empty = friends.isNull() | (friends == F.lit("")) | (friends == F.lit("None"))
    return F.when(empty, F.lit(0)).otherwise(F.size(F.split(friends, ", ", -1))).cast("int")
