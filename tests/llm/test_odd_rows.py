"""Every operator on odd rows and on empty tables."""

import pytest
from pyspark.sql import functions as F

from tillflow.llm.chat import render_perspectives
from tillflow.llm.decontaminate import find_contamination, remove_contaminated, remove_spans
from tillflow.llm.exact_dedup import group_copies
from tillflow.llm.language import fit_languages, identify_languages
from tillflow.llm.line_dedup import drop_repeated_lines
from tillflow.llm.mixing import mix_sources
from tillflow.llm.quality import fit_quality, quality_column
from tillflow.llm.secrets import find_secrets
from tillflow.llm.simhash import drop_near_duplicates, near_duplicates
from tillflow.llm.warc import read_records, write_archives

ITEMS = "item_id long, text string"

# Operators that return a row for each document.
WHOLE = {
    "contamination": lambda d: find_contamination(d, d.sparkSession.createDataFrame([(1, "seven wizards"), (2, None), (3, "")], ITEMS)),
    "contaminated spans": lambda d: remove_spans(d, d.sparkSession.createDataFrame([(None, "seven wizards")], ITEMS)),
    "exact copies": group_copies,
    "languages": lambda d: identify_languages(d, fit_languages(d)),
    "repeated lines": drop_repeated_lines,
    "mix": mix_sources,
    "quality": lambda d: d.withColumn("quality", quality_column(F.col("text"), fit_quality(d.withColumn("quality", F.lit(1))))),
    "secrets": lambda d: find_secrets(d, repository=F.col("doc_id"), owner=F.col("source")),
    "near copies": near_duplicates,
}


@pytest.mark.parametrize("name", WHOLE)
def test_each_document_and_column_stays(documents, name):
    result = WHOLE[name](documents)
    assert set(documents.columns) - {"text"} <= set(result.columns)
    rows = result.select("doc_id", "key").collect()
    assert sorted(map(str, rows)) == sorted(map(str, documents.select("doc_id", "key").collect()))


@pytest.mark.parametrize("name", WHOLE)
def test_empty_table(documents, name):
    assert WHOLE[name](documents.where("false")).collect() == []


def test_filters_on_empty_tables(spark, documents):
    none = documents.where("false")
    items = spark.createDataFrame([], ITEMS)
    assert remove_contaminated(documents, items).count() == documents.count()
    assert drop_near_duplicates(none).collect() == []


def test_other_tables_when_empty(spark, scratch):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert render_perspectives(turns).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(pages, f"{scratch}/none"), f"{scratch}/none").collect() == []
