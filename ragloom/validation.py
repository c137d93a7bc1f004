"""Argument validation that jobs run before starting any work."""

import re


def require_non_blank(**names: str | None) -> None:
    """Raise ``ValueError`` if any keyword argument is None or blank."""
    for argument, value in names.items():
        if value is None or not value.strip():
            raise ValueError(f"{argument} must not be empty")


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than ``minimum``."""
    for argument, value in values.items():
        if value < minimum:
            raise ValueError(f"{argument} must be at least {minimum}, not {value}")


def require_identifier(name: str | None) -> str:
    """Return ``name`` if it is safe as a directory name and SQL identifier, otherwise raise ``ValueError``."""
    require_non_blank(name=name)
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name must be a letter followed by letters, digits or underscores, not {name!r}"
        )
    return name
