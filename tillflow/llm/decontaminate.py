"""Benchmark decontamination: find and remove test passages in training documents.

Both sides are normalised to lower-case words.  Every run of ``window`` consecutive
words of a benchmark item goes into a hash set that all executors hold; the documents
are scanned word by word against it, hits are verified on the words themselves, and
the words inside any occurrence count as hit.  The scan needs no shuffle; only hits do.

Everything is built from Spark SQL functions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import PLAIN_GAP, ascii_lower, free_name, plain_words, row_key

def window_index(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of all items: ``hash, words, length`` and the ``items`` that hold them.

    An item of fewer words than ``window``, but not none, is one window.
    """
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), plain_words(ascii_lower(F.col(text_col))).alias("all"))
    sized = words.where(F.size("all") > 0).withColumn("length", F.least(F.size("all"), F.lit(window)))
    starts = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)))
    windows = starts.select("item", "length", F.slice("all", F.col("at"), F.col("length")).alias("words"))
    return windows.groupBy("words", "length").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("words"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    min_share: float = 0.05,
    broadcast_bytes: int = 200_000_000,
) -> DataFrame:
    """``documents`` with ``contamination``: words, hit word positions, items and the verdict.

    The struct has ``n_words``, ``hits`` (sorted 1-based positions of hit words), ``items``
    (ids of items with an occurring window, sorted as strings) and ``contaminated`` (some
    word is hit and the hit words are at least ``min_share`` of all).

    The benchmark's windows are broadcast if their words and items have at most
    ``broadcast_bytes``.  Larger ones are joined by a shuffle of hashes, and the words of each
    document that meets one are shuffled once to verify it, with the same result.  NULL or wordless texts
    have no hits.  Items without an id mark words but are not listed.  Repeated rows each
    get the same verdict.  All columns of ``documents`` stay; a column already named
    ``contamination`` is replaced.
    """
    documents = documents.drop("contamination")
    index = window_index(benchmark, item_id_col, item_text_col, window).checkpoint()
    held = F.size("words") * 16 + F.octet_length(F.array_join("words", "")) + F.size("items") * 16 + F.octet_length(F.array_join("items", ""))
    shape = index.agg(F.sum(held + 100).alias("bytes"), F.collect_set("length").alias("lengths")).first()
    lengths = sorted(shape["lengths"]) or [window]
    table = index.select("hash", F.col("words").alias("expected"), "items")

    key = free_name(documents, "row_key")
    # Counted before the join, so that it carries no text unless the result does.
    count = F.size(plain_words(F.col(text_col))).cast("long")
    keyed = documents.withColumns({key: row_key(F.col(id_col), F.col(text_col)), f"{key}_words": count})
    words = keyed.select(F.col(key).alias("key"), plain_words(ascii_lower(F.col(text_col))).alias("words"))
    sized = words.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))).where(F.size("words") >= F.col("length"))
    scanned = sized.select("key", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    scanned = scanned.withColumn("hash", F.xxhash64(F.slice("words", F.col("at"), F.col("length"))))
    same = F.slice("words", F.col("at"), F.col("length")) == F.col("expected")
    if (shape["bytes"] or 0) <= broadcast_bytes:
        found = scanned.join(F.broadcast(table), "hash").where(same)
    else:
        near = scanned.drop("words").join(table, "hash")
        found = near.join(words.dropDuplicates(["key"]), "key").where(same)
    hits = found.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )

    joined = keyed.join(hits.withColumnRenamed("key", key).withColumnsRenamed({"hits": f"{key}_hits", "items": f"{key}_items"}), key, "left")
    n_words = F.col(f"{key}_words")
    at = F.coalesce(F.col(f"{key}_hits"), F.array().cast("array<int>"))
    verdict = F.struct(
        n_words.alias("n_words"),
        at.alias("hits"),
        F.coalesce(F.col(f"{key}_items"), F.array().cast("array<string>")).alias("items"),
        ((F.size(at) > 0) & (F.size(at) >= F.lit(min_share) * n_words)).alias("contaminated"),
    )
    return joined.withColumn("contamination", verdict).select(*documents.columns, "contamination")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that :func:`find_contamination` calls contaminated."""
    found = find_contamination(documents, benchmark, **options)
    return found.where(~F.col("contamination.contaminated")).drop("contamination")


def remove_spans(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """``documents`` with every hit word, and what separates it from the next, cut from the text."""
    found = find_contamination(documents, benchmark, text_col=text_col, **options)
    text, hits = F.col(text_col), F.col("contamination.hits")
    # Pieces alternate between words and what follows them; the first may be a gap alone.
    pieces = F.split(text, rf"(?<={PLAIN_GAP[:-1]})(?!{PLAIN_GAP[:-1]})")
    bare = F.when(text.rlike(f"^{PLAIN_GAP[:-1]}"), 1).otherwise(0)
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), F.transform(hits, lambda i: i + bare))
    rest = F.array_join(F.transform(kept, lambda i: F.element_at(pieces, i)), "")
    return found.withColumn(text_col, F.when(F.size(hits) > 0, rest).otherwise(text)).drop("contamination")
