"""Operators for preparing LLM training data from web pages, documents and chats.

Nothing else in the library imports this package. Its README lists the operators and how they scale.
"""
