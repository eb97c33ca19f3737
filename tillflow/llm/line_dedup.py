"""Line deduplication by aligning documents that share lines.

A run is the fewest lines in a row, from a given first or last line, that have the words of
a block.  Any block that two documents share is made of runs that both hold.  Each run links
its later holders to the first document that has it.  The two are then aligned with patience
diff on their runs.  What stands in another order is left over, and is aligned again until no
common run remains; of a repeated passage, the first in one meets the first in the other, and
so on.  A run in a third of the corpus adds one
link per holder, so none is too common to be followed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import free_name, row_key, word_count

FACTOR = 0x9E3779B97F4A7C15


def unique_matches(a: Sequence[int], b: Sequence[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """Positions of values that are unique in both ranges, the longest series that rises in both."""
    in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    at_b = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
    pairs = [(i, at_b[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in at_b]
    ends: list[int] = []  # smallest last position in b of a series of each length
    last: list[int] = []  # index of the pair that ends it
    before = [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        before[n] = last[k - 1] if k else -1
        ends[k : k + 1], last[k : k + 1] = [j], [n]
    series, n = [], last[-1] if last else -1
    while n >= 0:
        series.append(pairs[n])
        n = before[n]
    return series[::-1]


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: matching positions ``(i, j)``, rising in both sequences."""
    matches, open_ranges = [], [(0, len(a), 0, len(b))]
    while open_ranges:
        a0, a1, b0, b1 = open_ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        for i, j in unique_matches(a, b, a0, a1, b0, b1) if a0 < a1 and b0 < b1 else ():
            # The next range starts with this match and takes what follows it in both.
            open_ranges.append((a0, i, b0, j))
            a0, b0 = i, j
        if a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            open_ranges.append((a0, a1, b0, b1))
    return sorted(matches)


def runs(lines: Sequence[int], words: Sequence[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, end, mark`` of the shortest runs of at least ``min_words`` words from each line on and up to each line.

    Equal runs have equal marks, wherever they stand.
    """
    before = np.concatenate([[0], np.cumsum(words, dtype="i8")])
    at = np.arange(len(lines))
    ends = np.maximum(np.searchsorted(before, before[:-1] + min_words), at + 1)
    firsts = np.minimum(np.searchsorted(before, before[1:] - min_words, side="right") - 1, at)
    onwards, back = ends <= len(lines), firsts >= 0
    first, end = np.concatenate([at[onwards], firsts[back]]), np.concatenate([ends[onwards], at[back] + 1])
    # Sums of hashes times powers of an odd number, modulo 2**64; a run's sum is moved to power 0.
    up, down = (np.cumprod(np.full(len(lines) + 1, x, "u8")) for x in (FACTOR, pow(FACTOR, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(np.asarray(lines, "i8").view("u8") * up[:-1])])
    return first, end, ((sums[end] - sums[first]) * down[first]).view("i8")


def numbered(marks: Sequence[int]) -> list[tuple[int, int]]:
    """Each mark with the number of equal ones before it."""
    seen: Counter[int] = Counter()
    found = []
    for mark in marks:
        found.append((mark, seen[mark]))
        seen[mark] += 1
    return found


def ordered_runs(lines: Sequence[int], words: Sequence[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`runs` in the order in which they stand, each once."""
    first, end, marks = runs(lines, words, min_words)
    spans, at = np.unique(np.stack([first, end], axis=1), axis=0, return_index=True)
    return spans[:, 0], spans[:, 1], marks[at]


def common_lines(later: Sequence[int], words: Sequence[int], earlier: Sequence[int], min_words: int) -> list[int]:
    """1-based numbers of the lines of ``later`` in blocks of at least ``min_words`` words that ``earlier`` has anywhere."""
    # Lines that only ``earlier`` has can't be in a common run, so their words don't matter.
    size = dict(zip(later, words, strict=True))
    first, end, marks = ordered_runs(later, words, min_words)
    held = ordered_runs(earlier, [size.get(line, 0) for line in earlier], min_words)[2]
    left = np.flatnonzero(np.isin(marks, held))
    target = numbered(held[np.isin(held, marks)].tolist())
    depth = np.zeros(len(later) + 1, int)
    while len(left):
        matched = np.array([i for i, _ in align(numbered(marks[left].tolist()), target)], int)
        if not len(matched):
            break
        np.add.at(depth, first[left[matched]], 1)
        np.add.at(depth, end[left[matched]], -1)
        left = np.delete(left, matched)
    return (np.flatnonzero(np.cumsum(depth)) + 1).tolist()


def find_repeated_lines(documents: DataFrame, *, id_col: str, text_col: str, min_block_words: int) -> DataFrame:
    """``key, gone``: line numbers to delete, by :func:`~tillflow.llm.text.row_key` of id and text."""
    lines = F.split(F.col(text_col), "\n")
    light = documents.where(F.col(text_col).isNotNull()).select(
        row_key(F.col(id_col), F.col(text_col)).alias("key"),
        F.col(id_col).alias("id"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: word_count(x).cast("int")).alias("words"),
    )
    light = light.dropDuplicates(["key"]).checkpoint()

    def marks(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lines, words in batches:
            yield pd.Series([np.unique(runs(a, w, min_block_words)[2]) for a, w in zip(lines, words, strict=True)], dtype=object)

    holders = light.select("key", "id", F.explode(F.pandas_udf(marks, "array<long>")("lines", "words")).alias("mark"))
    firsts = holders.groupBy("mark").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key")).alias("first"), F.count("*").alias("n"))
    # Read from a checkpoint, the first holders leave Spark free to split a common line in the join.
    firsts = firsts.where("n > 1").select("mark", F.col("first.key").alias("earlier")).checkpoint()
    pairs = holders.select("key", "mark").join(firsts, "mark").where(F.col("key") != F.col("earlier")).select("key", "earlier").distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("lines", "words", "held"))
            gone = [common_lines(a.tolist(), w, b.tolist(), min_block_words) for a, w, b in zip(*columns, strict=True)]
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "gone": gone})

    both = pairs.join(light.select("key", "lines", "words"), "key")
    both = both.join(light.select(F.col("key").alias("earlier"), F.col("lines").alias("held")), "earlier")
    found = both.select("key.a", "key.b", "lines", "words", "held").mapInPandas(compare, "a long, b long, gone array<int>")
    return found.where(F.size("gone") > 0).groupBy(F.struct("a", "b").alias("key")).agg(F.array_distinct(F.flatten(F.collect_set("gone"))).alias("gone"))


def drop_repeated_lines(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_block_words: int = 50) -> DataFrame:
    """``documents`` without blocks of lines that an earlier document has, plus ``removed_lines``.

    Earlier is the smaller id (NULL last).  A block counts if it has at least
    ``min_block_words`` words, wherever and however often it stands in the two; shorter ones,
    such as a licence line, stay.
    ``removed_lines`` has the sorted 1-based numbers of the deleted lines.

    NULL texts stay NULL.  A text that an earlier document holds in full becomes empty.  Rows
    that repeat both id and text are one document and are treated alike.  A column already
    named ``removed_lines`` is replaced.
    """
    documents = documents.drop("removed_lines")
    key = free_name(documents, "line_key")
    found = find_repeated_lines(documents, id_col=id_col, text_col=text_col, min_block_words=min_block_words)
    gone = F.coalesce(f"{key}_gone", F.array().cast("array<int>"))
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), gone)
    rest = F.array_join(F.transform(kept, lambda i: F.element_at(lines, i)), "\n")
    joined = documents.withColumn(key, row_key(F.col(id_col), F.col(text_col))).join(found.withColumnsRenamed({"key": key, "gone": f"{key}_gone"}), key, "left")
    joined = joined.withColumn("removed_lines", F.array_sort(gone)).withColumn(text_col, F.when(F.size(gone) > 0, rest).otherwise(F.col(text_col)))
    return joined.select(*documents.columns, "removed_lines")
