"""Spark data pipelines for a retrieval-augmented generation (RAG) assistant: corpus, curation and evaluation."""

__version__ = "0.1.0"
