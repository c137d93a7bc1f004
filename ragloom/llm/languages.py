"""Language identification by cross-parsing a text against a sample of each language (Ziv and Merhav 1993).

A text is greedily split into the longest phrases that occur in a sample. Encoding a phrase takes about log2(sample
length) bits, so the phrase count times that cost estimates the cross entropy. The language with the lowest is chosen.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm import transducers
from ragloom.llm.batches import flatten_bytes, sanitize_text, with_computed_columns
from ragloom.llm.transducers import END, START, Chunks
from ragloom.validation import require_at_least

UNDETERMINED = "und"
LETTER = r"\p{L}"

# With at most two states per byte, a state id fits in 15 bits and an automaton in 16 MB.
SAMPLE_BYTES = 1 << 14
# Combined size of all samples, which caps the model at 256 MB regardless of the number of languages.
TOTAL_SAMPLE_BYTES = 1 << 18
_SAMPLE_PASSAGE_CHARS = 128
_SPACE_BYTE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE_BYTE
    for byte in range(0x100)
)


@dataclass(frozen=True)
class PhraseCounter:
    """A sample's suffix automaton, compiled to a transducer that emits 1 at the start of each phrase.

    ``table`` holds ``next state << 1 | emitted`` at ``state * width + columns[byte]``.
    """

    table: np.ndarray
    columns: np.ndarray
    width: int
    phrase_bits: float

    @classmethod
    def of(cls, sample: bytes) -> "PhraseCounter":
        """Compile a sample. Any byte that does not occur in the sample counts as a separate phrase."""
        alphabet = [END, *sorted(set(sample))]
        columns = np.zeros(0x100, np.uint8)
        columns[alphabet] = 1 + np.arange(len(alphabet))
        transitions = _build_suffix_automaton(
            columns[np.frombuffer(sample, np.uint8)].tolist()
        )
        table = np.zeros(
            (len(transitions), 1 + len(alphabet)),
            np.uint16 if len(transitions) <= 1 << 15 else np.int32,
        )
        for state, targets in enumerate(transitions):
            table[state, list(targets)] = list(targets.values())
        restart = table[START] << 1 | 1
        table = np.where(table > 0, table << 1, restart)
        table[START], table[:, columns[END]] = restart, START
        return cls(
            table.ravel(),
            columns,
            table.shape[1],
            float(np.log2(max(len(sample), 0x100))),
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self.table.take(
            states.astype(np.intp) * self.width + self.columns.take(symbols)
        )
        return transitions >> 1, transitions & 1

    def walk(self, symbols: list[int]) -> int:
        transition = START
        n_phrases = 0
        lookup = self.table.item
        for column in self.columns[symbols].tolist():
            transition = lookup((transition >> 1) * self.width + column)
            n_phrases += transition & 1
        return n_phrases


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one automaton per trained language."""

    counters: dict[str, PhraseCounter]

    def predict(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's likelihood normalized over all languages.

        The full text is parsed without truncation, lowercased and with ASCII digits and punctuation removed. Text that
        is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages. Ties are
        broken by language name. Each row is classified independently from its text alone, so duplicate rows are
        preserved and an empty input produces no rows. Existing ``lang_pred`` and ``score`` columns are replaced.
        """
        languages = sorted(self.counters)
        counters_bc = docs.sparkSession.sparkContext.broadcast(
            [self.counters[language] for language in languages]
        )

        def predict_batch(texts: pa.Array) -> list:
            if not languages:
                return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
            chunks = Chunks.of(*_normalize_texts(texts))
            bits = np.array(
                [
                    transducers.sum_outputs(counter, chunks) * counter.phrase_bits
                    for counter in counters_bc.value
                ]
            )
            has_letter = np.asarray(pc.match_substring_regex(texts, LETTER))
            predictions = pa.array([*languages, UNDETERMINED]).take(
                np.where(has_letter, bits.argmin(0), len(languages))
            )
            return [predictions, has_letter / np.exp2(bits.min(0) - bits).sum(0)]

        return with_computed_columns(
            docs, sanitize_text(text), "lang_pred string, score double", predict_batch
        )


def train_language_model(
    labelled: DataFrame,
    *,
    examples: int = 256,
    sample_bytes: int = SAMPLE_BYTES,
    total_sample_bytes: int = TOTAL_SAMPLE_BYTES,
) -> LanguageModel:
    """Train on the ``text`` of about ``examples`` rows per non-null ``lang``, sampled by hashing ``doc_id``.

    Distinct passages from throughout those texts, also selected by hash, form a sample of ``sample_bytes``; the
    remaining text is unused. If the samples would exceed ``total_sample_bytes`` (more than 16 languages by default),
    that budget is split equally between them. The model uses at most 1 KB per sampled byte, or 2 KB with samples
    larger than the default.

    Languages whose sampled rows contain no letters are skipped, as is ``und``. Rows with a null id are sampled by
    hashing their text. The model does not depend on row order or partitioning.
    """
    require_at_least(1, examples=examples)
    require_at_least(
        _SAMPLE_PASSAGE_CHARS,
        sample_bytes=sample_bytes,
        total_sample_bytes=total_sample_bytes,
    )
    id_hash = F.when(F.isnotnull("doc_id"), _hash_fraction("doc_id")).alias("lot")
    rows = labelled.select("lang", sanitize_text().alias("text"), id_hash).filter(
        F.col("lang") != UNDETERMINED
    )

    max_languages = total_sample_bytes // _SAMPLE_PASSAGE_CHARS
    hash_threshold = F.greatest(examples / F.count("*"), F.min("lot")).alias(
        "highest_lot"
    )
    thresholds = (
        rows.groupBy("lang").agg(hash_threshold).limit(max_languages + 1).toArrow()
    )
    if len(thresholds) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} different values; raise total_sample_bytes"
        )
    sample_bytes = min(sample_bytes, total_sample_bytes // max(1, len(thresholds)))

    is_sampled = F.coalesce("lot", _hash_fraction("text")) <= F.col("highest_lot")
    sampled = rows.join(
        F.broadcast(labelled.sparkSession.createDataFrame(thresholds)), "lang"
    ).filter(is_sampled)
    passage = F.explode(
        F.regexp_extract_all(
            "text", F.lit(f"(?s){LETTER}.{{0,{_SAMPLE_PASSAGE_CHARS - 1}}}"), 0
        )
    )
    passage_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    )
    passages = (
        sampled.select("lang", passage.alias("passage"))
        .distinct()
        .withColumn("place", passage_rank)
    )

    def compile_sample(table: pa.Table) -> pa.Table:
        normalized, _ = _normalize_texts(
            pa.array([" ".join(table.sort_by("place")["passage"].to_pylist())])
        )
        counter = PhraseCounter.of(normalized[:sample_bytes].tobytes())
        transitions = {
            "table": [counter.table.tobytes()],
            "dtype": [counter.table.dtype.str],
        }
        metadata = {
            "columns": [counter.columns.tobytes()],
            "width": [counter.width],
            "bits": [counter.phrase_bits],
        }
        return pa.table({"lang": table["lang"][:1], **transitions, **metadata})

    # Each passage contributes at least a letter and a space, so later passages cannot fit in the sample.
    passages_by_lang = passages.filter(F.col("place") <= sample_bytes // 2).groupBy(
        "lang"
    )
    schema = "lang string, table binary, dtype string, columns binary, width long, bits double"
    automata = passages_by_lang.applyInArrow(compile_sample, schema)
    return LanguageModel(
        {
            language: PhraseCounter(
                np.frombuffer(table, dtype),
                np.frombuffer(columns, np.uint8),
                width,
                bits,
            )
            for language, table, dtype, columns, width, bits in automata.collect()
        }
    )


def _hash_fraction(column: str) -> Column:
    """Hash the column's value to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 52)) / (1 << 52)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as flat bytes and bounds, collapsing each run of ASCII non-letters to one space."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8)
    follows_space = np.concatenate([[False], data == _SPACE_BYTE])
    follows_space[bounds] = False
    extra_spaces = np.flatnonzero(follows_space[:-1] & (data == _SPACE_BYTE))
    return np.delete(data, extra_spaces), bounds - np.searchsorted(extra_spaces, bounds)


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, which matches all substrings (Blumer et al. 1985)."""
    transitions = [{}]
    suffix_links = [None]
    lengths = [0]
    last = START
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(START)
        lengths.append(lengths[state] + 1)
        while state is not None and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state is None:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state is not None and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, suffix_links[state]
    return transitions
