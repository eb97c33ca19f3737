"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Documents whose 64-bit fingerprints differ in a few bits are linked, and linked documents
form groups.  Of two such fingerprints, one 32-bit half differs in at most half of the
allowed bits.  Each half therefore goes into a table, every fingerprint looks up the small
Hamming ball around its own halves there, and the full distance is verified on each match.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.text import free_name, row_key

BITS = 64
HALF = 32
SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; 0 for a text without words.

    Words stand between ASCII white space, with A-Z in lower case.  Repeated shingles count
    each time.  A text with fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` of a string column, as a signed 64-bit number."""

    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(each, "long")(text)


def ball(radius: int) -> list[int]:
    """All 32-bit masks with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(HALF), r)]


def link_fingerprints(prints: DataFrame, max_distance: int = 3, crowded: int = 1000) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct ``print`` values within ``max_distance`` bits.

    Where up to ``crowded`` fingerprints share a half, each pair in reach is a link.  In a
    more crowded place that would grow with the square of the group.  There, fingerprints
    meet at the points between them: if one is within ``near`` bits of a point, all others
    whose distance to the point leaves them in its reach are linked to it alone.  Every pair
    in reach has such a point, so both ways give the same groups.
    """
    near = max_distance // 2
    low = F.lit((1 << HALF) - 1)
    halves = [F.col("print").bitwiseAND(low), F.shiftrightunsigned("print", HALF)]
    sides = F.array(*[F.struct(F.lit(i).alias("side"), h.alias("own"), halves[1 - i].alias("other")) for i, h in enumerate(halves)])
    table = prints.select("print", F.inline(sides)).checkpoint()
    probes = table.withColumn("mask", F.explode(F.lit(ball(near)).cast("array<long>"))).select(
        "side", F.col("own").bitwiseXOR(F.col("mask")).alias("own"), F.bit_count("mask").alias("off"), "other", F.col("print").alias("a")
    )
    sizes = table.groupBy("side", "own").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("side", "own").checkpoint()
    targets = table.select("side", "own", F.col("print").alias("b"))
    in_reach = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    if sizes.isEmpty():
        return join_where(probes, targets, in_reach)

    keys = ["side", "own"]
    links = join_where(probes, targets.join(sizes, keys, "left_anti"), in_reach)
    point = F.col("other").bitwiseXOR(F.col("mask")).alias("point")
    around = table.join(sizes, keys).withColumn("mask", F.explode(F.lit(ball(near)).cast("array<long>")))
    centres = around.select(*keys, point, "print").groupBy(*keys, "point").agg(F.min("print").alias("b"))
    reach = F.lit([ball(max_distance - near - off) for off in range(near + 1)]).cast("array<array<long>>")
    members = probes.join(sizes, keys).withColumn("mask", F.explode(F.element_at(reach, F.col("off") + 1))).select(*keys, point, "a")
    return links.unionByName(members.join(centres, [*keys, "point"]).where("a <> b").select("a", "b").distinct())


def join_where(probes: DataFrame, targets: DataFrame, condition: Column) -> DataFrame:
    """``a, b`` of the rows that share a half and meet ``condition``."""
    same = (F.col("p.side") == F.col("t.side")) & (F.col("p.own") == F.col("t.own"))
    return probes.alias("p").join(targets.alias("t"), same & condition).select("a", "b")


def near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """``documents`` without their text, with ``near``: fingerprint and group of each.

    The struct has ``print`` (signed 64-bit) and ``group_id``, the smallest id that can be
    reached over links, the document itself included.  NULL, empty and blank texts have
    fingerprint 0 and are linked like others.  NULL ids are never a ``group_id`` unless the
    group has no other.  Repeated rows are repeated in the result.
    """
    name = free_name(documents, "near_print")
    rest = [c for c in documents.columns if c not in (text_col, "near")]
    light = documents.select(*rest, fingerprint_column(F.col(text_col), shingle_words).alias(name)).checkpoint()
    groups = group_prints(light.select(F.col(name).alias("print"), F.col(id_col).alias("id")), max_distance)
    joined = light.join(groups.withColumnsRenamed({"print": name, "first": f"{name}_first"}), name)
    return joined.select(*rest, F.struct(F.col(name).alias("print"), F.col(f"{name}_first").alias("group_id")).alias("near"))


def group_prints(light: DataFrame, max_distance: int) -> DataFrame:
    """``print, first``: for each fingerprint in ``light`` the smallest ``id`` of its group."""
    nodes = light.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    components = connected_components(link_fingerprints(nodes.select("print"), max_distance).checkpoint())
    named = nodes.join(components, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    firsts = named.groupBy("component").agg(F.min("id").alias("first"))
    return named.join(firsts, "component").select("print", "first")


def drop_near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id (NULL last)."""
    key = free_name(documents, "near_key")
    hashed = [F.col(f.name) for f in documents.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    keyed = documents.withColumn(key, row_key(*hashed))
    light = keyed.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(key).alias("key")).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print"))
    winners = group_prints(light.checkpoint(), max_distance).select(F.col("first.key").alias(key)).distinct()
    return keyed.join(winners, key, "left_semi").dropDuplicates([key]).drop(key)
