"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator as DataFrame functions with their own general
interface; ``queries`` applies them to whole tables and derives compact digests
of their results.
"""
