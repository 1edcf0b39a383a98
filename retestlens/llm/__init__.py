"""Operators that turn raw web text, pages and chats into language-model training data."""
