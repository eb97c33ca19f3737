"""Phrase mining: word sequences that occur together more often than their parts suggest.

Counts come from suffix trees over words, cut off at the longest phrase.  A tree over a large
corpus fits in no memory, so it is partitioned vertically: word prefixes are grouped until a
group has as many suffixes as a task may hold, and a prefix with more than that is extended by
its next word.  The subtrees of a group are built independently of all others, and the count
of any phrase is the total of the leaves below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A-Z in lower case, tabs as spaces, and each character that ends a piece as a line feed.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + b".,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
TOGETHER = 12_000_000  # characters whose suffixes are counted at once
SUFFIXES = 2_000_000  # suffixes counted at once; keeps three word numbers within 63 bits
MOST_EXTENDED = 100_000
NO_WORD = -1


def split_words(text: bytes) -> tuple[pa.StringArray, np.ndarray]:
    """The words of a text that went through :data:`PLAIN`, and the number of the piece that each is in."""
    data = np.frombuffer(text, np.uint8)
    ends = data == 10
    inside = ~(ends | (data == 32))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    offsets = np.append(np.cumsum(inside, dtype="i4")[starts] - 1, inside.sum()).astype("i4")
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, np.cumsum(ends, dtype="i4")[starts]


def number_suffixes(text: bytes, depth: int) -> Iterator[tuple[pa.StringArray, list[tuple[np.ndarray, np.ndarray]]]]:
    """The distinct words of each stretch of a text; and, for one word, two and so on up to ``depth``, a number for
    each suffix cut off there and whether it has as many words.  :func:`spell` turns numbers into phrases."""
    words, piece = split_words(text)
    room = min(SUFFIXES, int(2 ** (63 / depth)) - 2 * depth)
    for at in range(0, len(words), room):
        coded = words[at : at + room + depth - 1].dictionary_encode()
        codes, own = coded.indices.to_numpy().astype("i8") + 1, piece[at : at + room + depth - 1]
        n, base = min(room, len(codes)), len(coded.dictionary) + 1
        key, levels = np.zeros(n, "i8"), []
        for ahead in range(depth):
            inside = np.zeros(n, bool)
            there = min(n, len(codes) - ahead)
            inside[:there] = own[ahead : ahead + there] == own[:there]
            key = key * base
            key[inside] += codes[ahead : ahead + there][inside[:there]]
            levels.append((key, inside))
        yield coded.dictionary, levels


def spell(words: pa.StringArray, numbers: np.ndarray, depth: int) -> pa.StringArray:
    """The phrases, with a space between words, that have these numbers at ``depth``."""
    columns = []
    for _ in range(depth):
        numbers, code = np.divmod(numbers, len(words) + 1)
        columns.insert(0, words.take(pa.array(code - 1, mask=code == 0)))
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip")


def count_suffixes(text: bytes, depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct suffixes of all pieces, cut off at ``depth`` words, with a space between words; and how often each occurs."""
    for words, levels in number_suffixes(text, depth):
        found, counts = np.unique(levels[-1][0], return_counts=True)
        yield spell(words, found, depth), counts


def count_starts(text: bytes, depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """How often each word occurs, and each phrase of two to ``depth`` words that begins over one in ``MOST_EXTENDED``
    suffixes of its stretch; the empty phrase stands for all words."""
    for words, levels in number_suffixes(text, depth):
        total = len(levels[0][0])
        yield pa.array([""]), np.array([total])
        for size, (numbers, inside) in enumerate(levels, 1):
            found, counts = np.unique(numbers[inside], return_counts=True)
            many = counts > (total / MOST_EXTENDED if size > 1 else 0)
            yield spell(words, found[many], size), counts[many]


def each_part(texts: DataFrame, count: Callable[[str, bytes], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` gives for the texts of each part, many at once (``texts`` has ``part, text``)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = defaultdict(list), 0
            for row, (part, text) in enumerate(zip(batch["part"].to_pylist(), batch["text"], strict=True), 1):
                waiting[part].append(text.as_py())
                size += len(waiting[part][-1])
                if size >= TOGETHER or row == len(batch):
                    for part, some in waiting.items():
                        yield from count(part, "\n".join(some).encode().translate(PLAIN))
                    waiting, size = defaultdict(list), 0

    return texts.mapInArrow(each, schema)


def hashes(words: Iterable[str]) -> np.ndarray:
    return hash_array(np.array([*words], object), categorize=False)


def extend(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a prefix and its next word."""
    return (prefix ^ word) * np.uint64(0x9E3779B97F4A7C15) + (word >> np.uint64(32))


def group_suffixes_of(part: str, text: bytes, depth: int, groups: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of two words or more, one row for all that go to one group: their phrases in lines, and their counts.

    The group follows from the first two words, and from one more for each prefix in ``crowded`` (hashes).
    """
    for words, levels in number_suffixes(text, depth):
        found, counts = np.unique(levels[-1][0][levels[1][1]], return_counts=True)
        if not len(found):
            continue
        base, own = len(words) + 1, np.append(np.zeros(1, "u8"), hashes(words.to_pylist()))
        key, prefix = np.repeat(hashes([part]), len(found)), np.full(len(found), 2)
        for size in range(1, depth + 1):
            longer = extend(key, own[found // base ** (depth - size) % base])
            if size > 2:
                more = (prefix == size - 1) & np.isin(key, crowded)
                prefix += more
                longer = np.where(more, longer, key)
            key = longer
        slot = (key >> np.uint64(32)).astype("i8") % groups * (depth + 1) + prefix
        order = np.argsort(slot.astype("u2") if groups * (depth + 1) < 2**16 else slot, kind="stable")  # 16 bits sort fastest
        slot = slot[order]
        at = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        ends = np.append(at, len(slot)).astype("i4")
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), spell(words, found[order], depth)), "\n")
        numbers = pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends * 4), pa.py_buffer(counts[order].astype("i4"))])
        group, prefix = np.divmod(slot[at], depth + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(group.astype("i4")), pa.repeat(part, len(at)), pa.array(prefix.astype("i4")), lines, numbers], ["group", "part", "prefix", "phrases", "counts"]
        )


def read_subtrees(batches: Iterator[pa.RecordBatch], depth: int, least: int) -> Iterator[pa.RecordBatch]:
    """Build the subtrees of a group from its suffixes and return the nodes with their totals.

    Sorted suffixes are the leaves of the tree; a node of some depth begins wherever that many
    first words change.  Nodes of one word are left out, and those below ``least``, but not those whose
    prefix is spread over several groups (``prefix`` longer than they are), as each has a part of their total.
    """
    group = [b for b in batches if len(b)]
    if not group:
        return
    rows = pa.Table.from_batches(group)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "i4").astype("i8")
    sizes = pc.binary_length(rows["counts"]).to_numpy() // 4
    words, line = split_words("\n".join(rows["phrases"].to_pylist()).encode())
    lengths = np.bincount(line, minlength=len(counts))
    starts = np.cumsum(lengths) - lengths
    known = words.dictionary_encode()
    numbers = np.append(known.indices.to_numpy(), NO_WORD)
    parts = rows["part"].combine_chunks().dictionary_encode()
    codes = [np.repeat(parts.indices.to_numpy(), sizes)]
    codes += [numbers[np.where(lengths > k, starts + k, -1)] for k in range(depth)]
    base = len(known.dictionary) + 1
    if len(parts.dictionary) * base**depth < 2**63:  # one number per row sorts much faster
        order = np.argsort(reduce(lambda key, code: key * base + (code + 1), codes[1:], codes[0].astype("i8")))
    else:
        order = np.lexsort(codes[::-1])
    counts, prefix = counts[order], np.repeat(rows["prefix"].to_numpy(), sizes)[order]
    begins = np.zeros(len(order), bool)
    begins[0] = True
    for size, code in enumerate(codes):
        code = code[order]
        begins[1:] |= code[1:] != code[:-1]
        if size < 2:
            continue
        at = np.flatnonzero(begins)
        totals = np.add.reduceat(counts, at)
        nodes = (code[at] != NO_WORD) & ((totals >= least) | (prefix[at] > size))
        first = order[at[nodes]]
        spelled = [known.dictionary.take(pa.array(code[first])) for code in codes[1 : size + 1]]
        columns = {
            "part": parts.dictionary.take(pa.array(codes[0][first])), "phrase": pc.binary_join_element_wise(*spelled, " "),
            "size": pa.repeat(pa.scalar(size, pa.int32()), len(first)), "n": totals[nodes],
        }
        yield from pa.table(columns).to_batches(100_000)


def count_phrases(texts: DataFrame, longest: int, least: int, group_suffixes: int) -> DataFrame:
    """``part, phrase, size, n`` of all phrases of up to ``longest`` words that occur ``least`` times, and the empty
    phrase, which stands for all words of a part.

    Words are counted first.  Subtrees begin at two words, and a longer prefix is taken where over
    ``group_suffixes`` suffixes begin alike.  The first pass finds those too: it leaves out so little of
    a phrase that half of that number remains.
    """

    def starts_of(part: str, text: bytes) -> Iterator[pa.RecordBatch]:
        for phrases, counts in count_starts(text, longest - 1):
            yield pa.RecordBatch.from_arrays([pa.repeat(part, len(counts)), phrases, pa.array(counts)], ["part", "phrase", "n"])

    starts = each_part(texts, starts_of, "part string, phrase string, n long").groupBy("part", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    starts = starts.withColumn("size", size).where((F.col("size") != 1) | (F.col("n") >= least)).checkpoint()
    total = starts.where("size = 0").agg(F.sum("n")).first()[0] or 0
    most = max(group_suffixes, 2 * total // MOST_EXTENDED)
    # These are MOST_EXTENDED at most for each length.
    extended = starts.where((F.col("size") > 1) & (F.col("n") > most // 2)).select("part", "phrase").collect()
    keys = [reduce(extend, hashes([part, *phrase.split(" ")]).reshape(-1, 1)) for part, phrase in extended]
    crowded = np.concatenate([np.empty(0, "u8"), *keys])

    groups = max(1, -(-total // group_suffixes))
    suffixes = each_part(
        texts, lambda part, text: group_suffixes_of(part, text, longest, groups, crowded),
        "group int, part string, prefix int, phrases string, counts binary",
    )
    nodes = suffixes.repartitionById(groups, "group").mapInArrow(
        lambda batches: read_subtrees(batches, longest, least), "part string, phrase string, size int, n long"
    )
    longer = nodes.groupBy("part", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return longer.unionByName(starts.where("size < 2"))


def mine_phrases(
    documents: DataFrame,
    *,
    text_col: str = "text",
    part: Column,
    longest: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    group_suffixes: int = 1_000_000,
) -> DataFrame:
    """The best-scored phrases of each part: ``part, rank, phrase, a, l, r, n, score``.

    Words are what spaces and tabs separate, A-Z in lower case, within pieces that end at
    ``.,;:!?`` and at line ends.  A phrase has two to ``longest`` words and occurs ``a`` times,
    at least ``min_count``.  Cut in two, its parts occur ``l`` and ``r`` times, and the score is
    1,000,000 a² / (l r), rounded down, at its weakest cut.  A phrase is left out if a longer
    one that contains it occurs at least ``covered_percent`` as often.  ``n`` counts all words.

    Each part (a NULL one is ``und``) has its own counts and its first ``top`` phrases; ties go by
    count, then by phrase.  NULL and empty texts have no words.  Repeated rows count each time.
    """
    texts = documents.select(F.coalesce(part, F.lit("und")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = count_phrases(texts, longest, min_count, group_suffixes).checkpoint()
    candidates = counts.where("size > 1").select("part", "phrase", "size", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def joined(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("part", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    known = counts.where("size > 0")
    cuts = cuts.join(known.select("part", F.col("phrase").alias("first"), F.col("n").alias("l")), ["part", "first"])
    cuts = cuts.join(known.select("part", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["part", "rest"])
    # Decimals of 38 digits hold these products exactly, and div cuts off.
    score = F.expr("(CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cuts.groupBy("part", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("part", "phrase", "cut.*")

    inner = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    covers = inner.groupBy("part", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("cover"))
    free = scored.join(covers, ["part", "phrase"], "left").where(F.col("cover").isNull() | (100 * F.col("cover") < covered_percent * F.col("a")))

    # The first of each share of a part, then of the part, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = free.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = share.withColumn("rank", F.row_number().over(Window.partitionBy("part", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order))).where(F.col("rank") <= top)
    sizes = counts.where("size = 0").select("part", "n")
    return best.join(sizes, "part").select("part", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
