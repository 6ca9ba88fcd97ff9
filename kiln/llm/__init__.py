"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and the
query that applies it to a folder of tables. ``corpus_pipeline.py`` at the top
of the repository chains five of them.
"""
