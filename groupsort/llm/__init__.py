"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables, and ``corpus_pipeline.py`` at the top of the repository
chains several of them over a corpus.
"""
