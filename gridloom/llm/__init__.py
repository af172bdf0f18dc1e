"""Operators that turn raw documents, pages and chats into training data for language models.

Each module implements one operator with its own interface. `queries` applies them to the tables in a data folder.
Nothing else in the library imports this package.
"""
