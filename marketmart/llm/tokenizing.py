"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A BPE tokenizer first splits a text by a pattern and never merges across the splits. A text's ids are therefore the
concatenation of its words' ids, and most words in a batch are cache hits.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketmart.llm.arrays import build_binary_array, get_bytes_and_offsets

BATCH_BYTES = 2**22
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 1024
ID_LIST_TYPE = pa.list_(pa.uint32())

# Byte lookup tables: possible first bytes of UTF-8 whitespace, and ASCII letters.
MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Covers every kind of word boundary. If encoding it word by word changes the ids, fall back to whole-text encoding.
PROBE_TEXT = "It's one of the  best, isn't it...\n\nNo. 12 of 3,456\nÉtude \n e.g. (中文),\r\n\tend. "


class WordTokenizer:
    """A caching tokenizer that matches the library's output.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, definition: bytes, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task on every core.
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

        probe = pa.array([PROBE_TEXT])
        self._by_word = (
            self._encode_each(_pretokenize(probe)[0])
            .flatten()
            .equals(self._encode_each(probe).flatten())
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the n + 1 text offsets."""
        if self._by_word:
            words, word_offsets = _pretokenize(texts)
            ids = self._look_up(words)
            offsets = ids.offsets.to_numpy()[word_offsets]
        else:
            ids = self._encode_each(texts)
            offsets = ids.offsets.to_numpy()
        return np.insert(
            ids.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        indices = encoded.indices[n_cached:]
        counts = np.bincount(indices.to_numpy(), minlength=len(encoded.dictionary))
        counts[:n_cached] += self._uses
        self._words, self._uses = encoded.dictionary, counts
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._words[n_cached:])]
        )
        ids = self._ids.take(indices)
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        frequent = np.argsort(-self._uses)[: self._capacity // 2]
        frequent = frequent[
            np.cumsum(np.diff(get_bytes_and_offsets(self._words)[1])[frequent])
            <= 16 * self._capacity
        ]
        self._words, self._ids, self._uses = (
            self._words.take(frequent),
            self._ids.take(frequent),
            self._uses[frequent],
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = (
                texts[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def shared_tokenizer(definition: bytes) -> WordTokenizer:
    """Return this worker process's tokenizer, whose word cache is reused across tasks."""
    return WordTokenizer(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and the word offsets that delimit each text.

    A word starts at the last space or line feed before a visible character, or at a period or comma after a letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[spaces] = ~MAY_START_SPACE[data[spaces + 1]]
    is_boundary[offsets - 1] = (
        False  # The lookahead from a text's last byte crosses into the next text.
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = IS_LETTER[data[before_punctuation]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
