"""Preparing text for language models: filtering, cleaning, de-duplicating, mixing and encoding.

Every module holds one operator over a table of documents, vectors, pages or
conversations, and a short job function of (spark, folder) that applies it to
the whole table ``<folder>/<name>.parquet``.
"""
