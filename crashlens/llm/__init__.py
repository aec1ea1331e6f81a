"""Preparing text for language-model training: filtering, de-duplication, mixing, scoring, encoding.

Each module holds one operator over DataFrames of documents or pages;
``queries`` applies them to the landed tables.
"""
