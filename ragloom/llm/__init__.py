"""Operators that turn raw documents into training data for a language model.

The rest of the library never imports this package. ``queries`` provides a predefined query for every operator.
"""
