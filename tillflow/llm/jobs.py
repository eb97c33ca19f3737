"""The corpus operators applied to the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.chat import render_perspectives
from tillflow.llm.decontaminate import find_contamination
from tillflow.llm.exact_dedup import group_copies
from tillflow.llm.filter_audit import audit_filters, mark_later_copies
from tillflow.llm.language import fit_languages, identify_languages
from tillflow.llm.line_dedup import drop_repeated_lines
from tillflow.llm.mixing import mix_sources
from tillflow.llm.phrases import mine_phrases
from tillflow.llm.quality import fit_quality, quality_column
from tillflow.llm.secrets import find_secrets
from tillflow.llm.simhash import near_duplicates
from tillflow.llm.subwords import encode_texts
from tillflow.llm.text import SPACED_GAP
from tillflow.llm.warc import read_records, write_archives
from tillflow.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids, and NULL ones, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages of 13 words; 5% of them condemn it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(documents, table(spark, folder, "benchmark"), window=13, min_share=0.05)
    c = F.col("contamination")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        F.size(c["hits"]).cast("long").alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        c["contaminated"].alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document; its source is the owner and the document the repository."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    found = find_secrets(documents, repository=F.col("doc_id"), owner=F.col("source"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def looks(status: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["status"] == status)).cast("long").alias(f"n_{status}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        looks("live"),
        looks("example"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix takes each document when its sources weigh 1, 2 and 3 in turn."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    m = F.col("mix")
    return mix_sources(documents, weights=(1, 2, 3), max_repeats=3).select(
        "doc_id",
        m["size"].alias("size"),
        m["source_size"].alias("source_size"),
        m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document is in, and which row of it stays."""
    c = F.col("copy")
    return group_copies(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        c["keep_id"].alias("keep_id"),
        c["size"].alias("group_size"),
        c["kept"].alias("kept"),
        c["digest"].alias("text_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three words, and the groups linked by three bits at most."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(documents, shingle_words=3, max_distance=3).select(
        "doc_id",
        F.lower(F.lpad(F.hex("near.print"), 16, "0")).alias("fingerprint"),
        F.col("near.group_id").alias("component_id"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives under the shared folder and read back from them."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    archives = work_dir(spark, "archives")
    index = write_archives(pages, archives, min_revisit_bytes=0)
    of_id = pages.schema["page_id"].dataType
    return read_records(index, archives).select(
        F.col("id").cast(of_id).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(of_id).alias("refers_to"),
    )


def rotated_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from the perspective of each participant, in parts of 10,000 turns."""
    turns = table(spark, folder, "conversations").select("conv_id", "turn", "role", "text")
    return render_perspectives(turns, max_turns=10_000).withColumnRenamed("conversation", "conv_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by a network trained on four fifths of the ids."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = fit_languages(documents.where(~held_out()))
    return identify_languages(documents.drop("lang"), network).select(
        "doc_id", held_out().alias("held_out"), F.col("language.language").alias("lang_pred"), F.col("language.score").alias("score")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has."""
    return drop_repeated_lines(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by a line model trained on four fifths of the ids."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(~held_out())
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_column(F.col("text"), fit_quality(documents.join(labels, "doc_id"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def subword_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's subword ids, and a digest of the text decoded from them.

    ``vocabulary`` is a SentencePiece file that the driver can read, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = Path(vocabulary or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").read_bytes()
    t = F.col("tokens")
    return encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model).select(
        "doc_id",
        F.size(t["ids"]).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(t["ids"], " "), 256).alias("ids_sha256"),
        F.sha2(t["decoded"], 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each language, at each step of each order.

    Documents fail A with under 100 words, B with under 80% distinct words, C with over 10%
    capital letters, D with any of ``#$%&*|`` and E as copies of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACED_GAP), "")
    documents = table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "text",
        (F.size(words) < 100).alias("short"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)).alias("shouting"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    marked = mark_later_copies(documents, id_col="doc_id", text_col="text", to="copied")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copied")), strict=True))
    return audit_filters(marked.join(labels, "doc_id", "left"), failures, part=F.col("lang"), good=F.col("quality") == 1, toxic=F.col("toxic") == 1)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    phrases = mine_phrases(table(spark, folder, "documents"), part=F.col("lang"), longest=3, min_count=10, covered_percent=50, top=2000)
    return phrases.withColumnRenamed("part", "lang")
