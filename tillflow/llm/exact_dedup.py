"""Exact deduplication on a cuckoo-filter index of live digests.

Texts are compared by the SHA-256 of their white-space-normalised form.  Each live document is
indexed by a digest of that and its id, so copies of one text spread over all index shards, and
when the document that stays is deleted, the next one is known.  A shard answers most lookups
from small fingerprints; a hit is verified against the full digest stored in the same slot.
Digests can be inserted and deleted, and a shard that overflows is rebuilt at twice the size
from its stored keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import free_name

SLOTS = 4
MAX_KICKS = 200
STATE = "key binary, digest binary, id string, row long, copies long"


class CuckooIndex:
    """Live digests with a value each, found through 16-bit fingerprints in two buckets."""

    def __init__(self, buckets: int = 1024):
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1  # buckets is a power of two
        self.marks = [0] * (buckets * SLOTS)
        self.entries: list[list | None] = [None] * (buckets * SLOTS)

    def places(self, digest: bytes) -> tuple[int, int, int]:
        """The fingerprint (never 0) and both buckets of a digest."""
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> int:
        """The slot that holds ``digest``, or -1."""
        mark, *buckets = self.places(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def insert(self, entry: list) -> None:
        """Add ``entry`` (its digest first), which must not be in the index."""
        left = self.settle(entry)
        if left is None:
            return
        stored, buckets = [*filter(None, self.entries), left], self.mask + 1
        while left:
            buckets *= 2
            self.clear(buckets)
            left = next(filter(None, map(self.settle, stored)), None)

    def settle(self, entry: list) -> list | None:
        """Place ``entry``, moving others to their second bucket; return one left without a slot."""
        mark, bucket, second = self.places(entry[0])
        for b in (bucket, second):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return None
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self.other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    return None
        return entry

    def delete(self, slot: int) -> None:
        self.marks[slot], self.entries[slot] = 0, None


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text`` with each run of ASCII white space as one space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def update_index(changes: DataFrame, live: DataFrame | None = None, keys_per_shard: int = 250_000) -> DataFrame:
    """The index after ``changes``: one row per live digest and id (``digest, id, row, copies``).

    ``changes`` has the same columns; negative ``copies`` take copies away, and what has no
    copies is deleted.  ``live`` is an earlier result.  Ids keep their type.
    """
    kind = changes.schema["id"].dataType
    rows = changes.select("digest", "id", "row", "copies", F.when(F.col("copies") > 0, 1).otherwise(2).alias("step"))
    if live is not None:
        rows = rows.unionByName(live.withColumn("step", F.lit(0)))
    text = F.col("id").cast("string")
    key = F.unhex(F.sha2(F.concat("digest", F.coalesce(F.concat(F.lit("="), text), F.lit("")).cast("binary")), 256))
    shards = max(1, -(-rows.count() // keys_per_shard))
    ordered = rows.withColumns({"key": key, "id": text}).repartition(shards, "key").sortWithinPartitions("step", "row")
    return ordered.select("key", "digest", "id", "row", "copies").mapInPandas(run_shard, STATE).select("digest", F.col("id").cast(kind).alias("id"), "row", "copies")


def first_copies(live: DataFrame) -> DataFrame:
    """Per digest of an index the document that stays (smallest id, NULL last) and the number of copies."""
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    return live.groupBy("digest").agg(first, F.sum("copies").alias("copies")).select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "copies")


def run_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooIndex()
    for batch in batches:
        for key, digest, name, row, copies in zip(*(batch[c] for c in ("key", "digest", "id", "row", "copies")), strict=True):
            key = bytes(key)
            slot = index.find(key)
            if slot < 0:
                if copies > 0:
                    index.insert([key, digest, name, row, copies])
                continue
            index.entries[slot][4] += copies
            if index.entries[slot][4] <= 0:
                index.delete(slot)
    entries = [e for e in index.entries if e]
    for at in range(0, len(entries), 10_000):
        yield pd.DataFrame(entries[at : at + 10_000], columns=["key", "digest", "id", "row", "copies"])


def group_copies(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without their text, with ``copy``: the group of equal texts each is in.

    The struct has ``digest`` (hexadecimal), ``keep_id`` (smallest id of the group), ``size``
    and ``kept``, true for exactly one row of each group, also where rows or ids repeat.
    NULL texts count as empty.  A NULL id is kept only if its group has no other.
    """
    row = free_name(documents, "row_number")
    rest = [c for c in documents.columns if c not in (text_col, "copy")]
    # The checkpoint holds no texts; it fixes the row numbers.
    light = documents.withColumn(f"{row}_digest", text_digest(F.col(text_col))).select(*rest, f"{row}_digest", F.monotonically_increasing_id().alias(row)).checkpoint()
    changes = light.select(F.col(f"{row}_digest").alias("digest"), F.col(id_col).alias("id"), F.col(row).alias("row"), F.lit(1).alias("copies"))
    index = first_copies(update_index(changes)).withColumnsRenamed({c: f"{row}_{c}" for c in ("digest", "keep_id", "keep_row", "copies")})
    copy = F.struct(
        F.lower(F.hex(f"{row}_digest")).alias("digest"),
        F.col(f"{row}_keep_id").alias("keep_id"),
        F.col(f"{row}_copies").alias("size"),
        (F.col(row) == F.col(f"{row}_keep_row")).alias("kept"),
    )
    return light.join(index, f"{row}_digest").select(*rest, copy.alias("copy"))
