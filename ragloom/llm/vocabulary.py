"""Load a BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass

# Byte-level vocabularies map these bytes to the matching Latin-1 characters, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ids, merges in rank order, and the remaining tokenizer config in ``steps``."""

    ids: Mapping[str, int]
    merges: list[tuple[str, str]]
    special_ids: Mapping[str, int]
    word_end: str
    steps: Mapping[str, dict | None]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file, rejecting options that would make the operators diverge from ``tokenizers``."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config.pop("model")
        added_tokens = config.pop("added_tokens")
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"{path} must be a plain BPE vocabulary, but has {unsupported or model['type']}"
            )
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        return cls(
            model["vocab"],
            merges,
            special_ids,
            model.get("end_of_word_suffix") or "",
            config,
        )

    def require_byte_level(self) -> "Vocabulary":
        """Validate that the vocabulary covers every byte and applies only standard byte-level pre-tokenization."""
        pre_tokenizer = self.steps["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_standard
            or pre_tokenizer["add_prefix_space"]
            or self.steps["normalizer"]
            or self.word_end
        ):
            raise ValueError(
                "a byte-level vocabulary without normalizer, prefix space or word ends is needed"
            )
        if not self.ids.keys() >= CHAR_TO_BYTE.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        return self


def token_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes, falling back to UTF-8 if it has characters outside the byte alphabet."""
    return (
        bytes(map(CHAR_TO_BYTE.__getitem__, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
