"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them to stored
tables.  Operators read their inputs by column name, ignore other columns, and never collect
documents to the driver.
"""
