"""Tests for the training data preparation operators. All texts, pages and chats are synthetic."""
