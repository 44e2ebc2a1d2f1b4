"""Operators that turn a corpus of documents, pages and dialogues into training data."""
