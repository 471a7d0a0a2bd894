"""Operators that turn raw text, web pages and vectors into training data."""
