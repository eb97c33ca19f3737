"""Python workers of the test session find the package in this repository."""

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture()
def documents(spark):
    """Invented documents with NULLs, an empty text, repeated rows and columns named like the operators' own."""
    prose = "the quick brown fox jumps over the lazy dog while seven wizards brew strong tea at dawn "
    rows = [
        (1, prose * 4, "en", "a", 1),
        (2, prose * 4, "en", "a", 2),
        (2, prose * 4, "en", "a", 2),
        (3, "", "en", "b", None),
        (4, None, None, None, 4),
        (None, "numbers 1 2 3", "en", None, 5),
        (5, "ça va très bien\nmerci beaucoup mes amis", "fr", "b", 6),
        (6, " \t\n ", None, "c", 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key int").selectExpr("*", "key AS print", "map('a', key) AS extra", "key AS `row`")
