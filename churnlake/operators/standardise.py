"""One standard spelling for customer ids and categories."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import KEY, STANDARD_VALUES, YES_NO_COLUMNS

#: What each way of writing a flag means, by its letters.
FLAG_SPELLINGS = {"yes": "Yes", "y": "Yes", "no": "No", "n": "No"}


def letters(value: str | Column) -> Column:
    """The ASCII letters, in lower case, and digits of a value: what its spellings share."""
    return F.lower(F.regexp_replace(value, "[^A-Za-z0-9]", ""))


def respelt(column: str, spellings: dict[str, str]) -> Column:
    """The listed value with the same letters and digits; other values and nulls stay."""
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    value = F.col(column)
    # Most values are in standard spelling already: to compare them costs far less than to take out their letters.
    return F.when(value.isin(*spellings.values()), value).otherwise(F.coalesce(F.try_element_at(known, letters(column)), value))


def spellings_of(values: Sequence[str]) -> dict[str, str]:
    return {"".join(c for c in v.lower() if c.isalnum()): v for v in values}


def standard_id(key: str = KEY) -> Column:
    """The id without spaces at its ends and with a to z in upper case; null if nothing is left."""
    return F.nullif(F.translate(F.trim(F.col(key)), ascii_lowercase, ascii_uppercase), F.lit(""))


def standardise(extracts: DataFrame, states: DataFrame) -> DataFrame:
    """Extract rows with ids, flags and categories in standard spelling.

    ``states`` is the short reference list whose column ``state`` has the
    standard names. Columns and their order stay.
    """
    fixed = {c: respelt(c, spellings_of(values)) for c, values in STANDARD_VALUES.items()}
    flags = {c: respelt(c, FLAG_SPELLINGS) for c in YES_NO_COLUMNS}
    listed = states.where("state is not null").groupBy(letters("state").alias("_letters")).agg(F.min("state").alias("_state"))
    rows = extracts.withColumns({KEY: standard_id(), **fixed, **flags})
    named = rows.join(listed, letters(rows["state"]) == F.col("_letters"), "left")
    return named.withColumn("state", F.coalesce("_state", "state")).select(*[f"`{c}`" for c in extracts.columns])
