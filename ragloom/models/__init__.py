"""Adapters for running user-supplied language and embedding models on executors, plus offline stubs."""
