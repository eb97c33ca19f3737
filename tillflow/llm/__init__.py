"""Corpus operators for training-data pipelines: deduplication, decontamination,
language and quality models, secret scans, source mixing, chat rendering and web archives.

Every operator takes and returns DataFrames; :mod:`tillflow.llm.jobs` applies each of
them to the tables of a folder.
"""
