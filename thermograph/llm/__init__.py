"""Preparation of text corpora for language-model training.

Each module holds one operator over whole tables of documents, web pages or
conversations; ``queries`` applies them to a data folder.
"""
