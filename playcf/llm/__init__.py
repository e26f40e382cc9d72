"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of chat messages, and the job that applies
it to a folder of tables.  Nothing else in the library imports this package.
"""
