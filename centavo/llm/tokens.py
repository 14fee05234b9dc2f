"""Tokenize text into token ids using a ``tokenizers`` vocabulary file."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from centavo.llm.arrays import Ragged, find_sorted
from centavo.llm.texts import hash_strings, split_words

# An encoder evicts rare words once its cache exceeds this many words, or eight times as many token ids.
MAX_KNOWN_WORDS = 2**19

_WORDS_PER_CALL = 128
_SEPARATOR = "\x01"
_CLOSING_MARKS = ".,;:!?"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_SPELLING_PROBES = [
    f"Wo{letter}{mark}" for letter in "rDéÑ" for mark in [*_CLOSING_MARKS, "!!"]
]
_SPACING_PROBE = " One  two,\tthree's\n\n4\x0b5\x0c(six)\r\n"

Encode = Callable[[pa.Array], Ragged]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to ship to the executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes texts without truncation or special tokens, and appends the end-of-document id to each.

    If the tokenizer discards whitespace, a word's ids don't depend on its position, so they are cached per distinct
    word. If it is also case-insensitive and splits off trailing punctuation, "Word," reuses the cached ids of "word"
    and ",". Probe strings detect both properties. Any other tokenizer encodes the full texts without caching.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core, and the library would otherwise start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self.id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)
        )

        self._encode: Encode = self._one_by_one
        if self._ids(_SPACING_PROBE) == list(
            chain(*map(self._ids, _SPACING_PROBE.split()))
        ):
            self._encode = encode_stems = _CachedWordEncoder(
                self._many_at_once, self.id_type
            ).encode
            probes = pa.array(_SPELLING_PROBES)
            if all(
                map(
                    np.array_equal,
                    self._one_by_one(probes),
                    self._one_by_one(_normalize_words(probes)),
                )
            ):
                self._encode = _CachedWordEncoder(
                    lambda words: encode_stems(_normalize_words(words)), self.id_type
                ).encode

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null or empty text yields only the end-of-document id."""
        ids = self._encode(texts.cast(pa.string()))
        return Ragged.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.sizes + 1
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> Ragged:
        rows = [
            np.array(self._ids(text or ""), self.id_type) for text in texts.to_pylist()
        ]
        return Ragged.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    def _many_at_once(self, words: pa.Array) -> Ragged:
        """Encode words in delimited batches, falling back to one call per word if the separator is ambiguous."""
        offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        ids = self._one_by_one(
            pc.binary_join(pa.ListArray.from_arrays(offsets, delimited), " ")
        ).values
        is_separator = np.isin(ids, self._ids(_SEPARATOR))
        if np.count_nonzero(is_separator) != len(words):
            return self._one_by_one(words)
        return Ragged(ids, np.insert(np.flatnonzero(is_separator), 0, 0)).where(
            ~is_separator
        )


class _CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses."""

    def __init__(self, encode_words: Encode, id_type: np.dtype):
        self._encode_words = encode_words
        self._know_only(
            np.empty(0, np.uint64), Ragged.of_sizes(np.empty(0, id_type), [])
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if (
            len(self._ids) > MAX_KNOWN_WORDS
            or len(self._ids.values) > 8 * MAX_KNOWN_WORDS
        ):
            self._forget_rare_words()
        words, distinct_words = split_words(texts)
        hashes = hash_strings(distinct_words)
        rows = self._rows[find_sorted(self._hashes, hashes)]
        self._met_again[rows[rows >= 0]] = True
        if len(misses := np.flatnonzero(rows < 0)):
            misses = misses[np.argsort(hashes[misses])]
            rows[misses] = self._remember(
                hashes[misses], self._encode_words(distinct_words.take(misses))
            )
        ids_by_word = self._ids.take(rows).take(words.values)
        return Ragged(ids_by_word.values, ids_by_word.offsets[words.offsets])

    def _remember(self, sorted_hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        rows = len(self._ids) + np.arange(len(ids))
        indices = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes, self._rows = np.insert(
            self._hashes, indices, sorted_hashes
        ), np.insert(self._rows, indices, rows)
        offsets = np.append(self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:])
        self._ids = Ragged(np.append(self._ids.values, ids.values), offsets)
        self._met_again = np.pad(self._met_again, (0, len(ids)))
        return rows

    def _forget_rare_words(self) -> None:
        """Evict words with no cache hit since the last eviction. Most words occur only once."""
        rows = self._rows[:-1]
        was_hit = self._met_again[rows]
        self._know_only(self._hashes[was_hit], self._ids.take(rows[was_hit]))

    def _know_only(self, sorted_hashes: np.ndarray, ids: Ragged) -> None:
        """Reset the cache to map each sorted hash to its row of ids. A trailing -1 is the sentinel for cache misses."""
        self._hashes, self._rows = sorted_hashes, np.append(
            np.arange(len(ids)), -1
        ).astype(np.int32)
        self._ids, self._met_again = ids, np.zeros(len(ids), bool)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in Latin-letter words. Other words are unchanged."""
    stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
    punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_latin_word = pc.equal(pc.binary_join_element_wise(stems, punctuation, ""), words)
    return pc.if_else(
        is_latin_word,
        pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " "),
        words,
    )


def as_binary(ids: Ragged) -> pa.Array:
    """Serialize each row of ids as little-endian uint32 values, the format used in DataFrame columns."""
    offsets = pa.array(4 * ids.offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets, pa.py_buffer(ids.values.astype("<u4"))]
    )
