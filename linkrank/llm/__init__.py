"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; :mod:`linkrank.llm.jobs` applies them
to the tables of a corpus folder.  Nothing else in the library imports this package.
"""
