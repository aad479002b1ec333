"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages;
``queries`` binds the operators to a folder of tables.
"""
