"""Preparing text corpora for language-model training.

Every module holds one operation on DataFrames of texts, messages, files or
vectors; :mod:`heatcast.llm.queries` applies them to a folder of tables.
"""
