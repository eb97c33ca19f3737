"""Audit of how document filters interact, whatever order they are applied in.

Filters are the players of a game whose value is the number of documents that they remove
together.  The Hart-Mas-Colell potential of a coalition is its value plus the potentials of
the coalitions with one filter less, divided by its size.  A filter's Shapley value is the
potential of all filters minus that without it.  What a filter removes at a step of some
order is the difference between two coalitions, so all orders come from one pass over the
documents, which counts them by the set of filters that they fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import free_name

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def potentials(values: list[int]) -> list[int]:
    """The potential of each coalition (a bit mask), times the factorial of the number of players.

    ``values`` has what each coalition is worth.  The factor keeps the numbers whole.
    """
    players = len(values).bit_length() - 1
    found = [0] * len(values)
    for coalition in range(1, len(values)):
        members = [1 << p for p in range(players) if coalition >> p & 1]
        found[coalition] = (factorial(players) * values[coalition] + sum(found[coalition ^ m] for m in members)) // len(members)
    return found


def removed_by(counts: dict[int, int], players: int) -> list[int]:
    """How many documents each coalition removes, from ``counts`` by the set of filters they fail."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << players)]


def order_steps(part: str, names: str, counts: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """All orders and steps of a part; ``counts`` has all, good and toxic documents by failed filters."""
    value, good, toxic = (removed_by({failed: c[k] for failed, c in counts.items()}, len(names)) for k in range(3))
    total, everyone = sum(c[0] for c in counts.values()), len(value) - 1
    potential = potentials(value)
    for order in permutations(range(len(names))):
        label, before = "".join(names[p] for p in order), 0
        for step, p in enumerate(order, 1):
            own, after = 1 << p, before | 1 << p
            removed = value[after] - value[before]
            yield (
                part, label, step, total - value[after], removed, value[own] - removed, value[everyone] - value[everyone ^ own],
                good[after] - good[before], toxic[after] - toxic[before], potential[everyone] - potential[everyone ^ own],
            )
            before = after


def audit_filters(documents: DataFrame, failures: dict[str, Column], *, part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per part, order of the filters and step; the filter of a step is that letter of ``filter_order``.

    ``failures`` has a one-letter name and a condition for each filter, true where a document
    fails it (NULL counts as false).  ``kept`` documents are left after the step, which
    ``removed`` some; ``redundant`` ones fail the filter but were gone before; ``unique_fails``
    fail no other filter.  ``good_lost`` and ``toxic_lost`` are removed documents for which the
    two conditions hold.  ``shapley`` is what the filter removes, summed over all orders.

    A NULL part is the empty string.  Repeated rows each count.  Without documents there is
    no row.  Work on the parts is small: at most one count per set of filters.
    """
    names = "".join(failures)
    failed = sum((F.when(fails, 1 << p).otherwise(0) for p, fails in enumerate(failures.values())), F.lit(0))
    marked = documents.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), good.alias("good"), toxic.alias("toxic"))
    counts = marked.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in STEPS.split(", ")]
        for batch in batches:
            for name, some in zip(batch["part"], batch["counts"], strict=True):
                yield pd.DataFrame(order_steps(name, names, {c["failed"]: (c["n"], c["good"], c["toxic"]) for c in some}), columns=columns)

    return parts.mapInPandas(each, STEPS)


def mark_later_copies(documents: DataFrame, *, id_col: str, text_col: str, to: str) -> DataFrame:
    """``documents`` without their text, with the boolean ``to``: a smaller id has the same text.

    Texts are compared by their SHA-256, NULL as empty.  A NULL id counts as the largest.
    Rows that share the smallest id and the text are no later copies.
    """
    name = free_name(documents, "copy")
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"))
    # The checkpoint holds no texts, and saves a second scan of them.
    light = documents.withColumns({f"{name}_text": digest, f"{name}_id": order}).drop(text_col, to).checkpoint()
    firsts = light.groupBy(F.col(f"{name}_text").alias(f"{name}_same")).agg(F.min(f"{name}_id").alias(f"{name}_first"))
    # The join goes by text and id, so that the copies of one text spread over many tasks.
    joined = light.join(firsts, (F.col(f"{name}_text") == F.col(f"{name}_same")) & (F.col(f"{name}_id") == F.col(f"{name}_first")), "left")
    return joined.withColumn(to, F.col(f"{name}_first").isNull()).select(*[c for c in documents.columns if c not in (text_col, to)], to)
