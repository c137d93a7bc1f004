import pytest


@pytest.fixture
def docs(frame):
    """Return a factory that builds a documents DataFrame from texts (assigned ids 0, 1, ...) or ``(id, text)`` pairs."""

    def build(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return frame("doc_id bigint, text string", pairs)

    return build


@pytest.fixture
def cluttered():
    """Return a function that adds collision-prone columns, plus any named ones, that operators must tolerate."""

    def add_extra_columns(df, *column_names):
        return df.selectExpr(
            "*",
            *[
                f"'clutter' as `{name}`"
                for name in ("row", "key", "a.b", "count", *column_names)
            ],
        )

    return add_extra_columns
