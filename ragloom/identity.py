"""Fingerprints for checking whether stored results were produced with the same model or settings."""

import hashlib

from pyspark import cloudpickle


def fingerprint_function(function: object) -> str:
    """Return a short hash of a function as pickled for executors: by name if importable, else by code and state."""
    return hashlib.sha256(cloudpickle.dumps(function)).hexdigest()[:16]


def fingerprint_settings(*settings: object) -> str:
    """Return a short hash of plain values, based on their ``repr``."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
