"""Synthetic text data shared by the operator tests."""

import random

# Edge cases for a tokenizer's pre-tokenization regex, normalizer and special token handling.
_TEXT_FRAGMENTS = [
    *"aelrvstE'''   \n\t.=-1",
    *[
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
        "\0",
        "é",
        "e\u0301",
        "\u0301",
        "Σ",
        "İ",
        "漢",
        "😀",
        "²",
    ],
    *["the", "ing", "<|endoftext|>", "<|startoftext|>", "<|end"],
]
LONG_TEXTS = [
    "=" * 30_001,
    "a" * 20_000,
    " " * 9_999 + "x",
    "-" * 777 + "ab" * 5_000,
    "so it goes, " * 40_000,
]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random strings of edge-case fragments, ranging from empty to several hundred bytes."""
    rng = random.Random(count)
    return [
        "".join(
            rng.choices(_TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5, 10, 40, 300]))
        )
        for _ in range(count)
    ]


def generate_random_text(
    seed: int, num_words: int, vocabulary_size: int = 100_000
) -> str:
    """Generate a string of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(num_words))
