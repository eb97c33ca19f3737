"""Text expressions and row keys shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
SPACED_GAP = r"[\x20\x09-\x0D]+"
# What separates words made of ASCII letters and digits and of all characters beyond ASCII.
PLAIN_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters keep their case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def plain_words(text: Column) -> Column:
    """Words of letters and digits, as they stand in ``text``; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, PLAIN_GAP), ""), F.array().cast("array<string>"))


def row_key(*columns: Column) -> Column:
    """128 bits that name a row by its content, equal for repeated rows and after a rerun."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores in front until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem = "_" + stem
    return stem


def hashed_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those with the lowest hashes of their ids; repeatable.

    The limit is found on the hashes alone, so that no task sends more than it must.
    """
    turn = F.xxhash64(id_col)
    last = df.select(turn.alias("turn")).orderBy("turn").limit(rows).agg(F.max("turn")).first()[0]
    return df.where(turn <= F.lit(last).cast("long")).orderBy(turn, *[c for c, t in df.dtypes if t in ("string", "int")]).limit(rows)
