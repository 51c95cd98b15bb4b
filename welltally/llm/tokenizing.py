"""Batch tokenization with a ``tokenizers`` file, caching the token ids of each distinct word.

Byte-pair tokenizers never merge across word boundaries, and words repeat throughout a corpus. Texts
are therefore split into words, and only those missing from the per-process cache are tokenized.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from welltally.errors import MissingInputError
from welltally.llm.arrays import RaggedArray

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4_500_000
WORD_CACHE_SIZE = 800_000
WORDS_PER_CALL = 512
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Punctuation that ends a word when it follows a letter.
TRAILING_PUNCTUATION = b'.,;:!?)"#$%&*'
# Per-word encoding is enabled only if it matches whole-text encoding on these texts.
PROBE_TEXTS = (
    "It's a test, isn't it.\n\nYes...  12,5 a.m.\tcafé \u00a0 naïve. 你好 . New York\r\n end ",
    " of the, in a.b e.g., ΟΔΟΣ e\u0301 x \n",
    'Line\nnext: "été"; (so)? a!b c#d e$f g%h i&j k*l',
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def get_encoder(definition: bytes) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder whose ids match whole-text tokenization without added special tokens."""

    def __init__(
        self, definition: bytes, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _letter_encoding_map(self._tokenizer)
        self._limit = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = _to_ragged([])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            *PROBE_TEXTS,
            *(f"a {token.content} b{token.content}." for token in added_tokens),
        ]
        per_word_ids = self._encode_by_word(pa.array(probes))
        whole_text_ids = self._encode_whole(probes)
        self.by_word = all(map(np.array_equal, per_word_ids, whole_text_ids))

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_whole(self, texts: Sequence[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _to_ragged([encoding.ids for encoding in encodings])

    def _encode_plain(self, words: Sequence[str]) -> RaggedArray:
        """Encode Latin-letter words directly, skipping pre-tokenization, which is most of the cost."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return _to_ragged(
            [[token.id for token in tokenize(w.translate(char_map))] for w in words]
        )

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        data, offsets = RaggedArray.of_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = (
            RaggedArray(data, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        cache_indices = self._look_up(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        # Common words tend to be cached first, so a full cache evicts its newer half.
        n_retained = (
            len(self._words) if len(self._words) <= self._limit else self._limit // 2
        )
        offsets = self._ids.offsets[: n_retained + 1]
        word_chunks = [self._words[:n_retained]]
        id_chunks = [RaggedArray(self._ids.values[: offsets[-1]], offsets)]

        word_indices = (
            pc.index_in(word_chunks[0], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), PLAIN_WORD_PATTERN)
        )
        for subset, encode in (misses[is_plain], self._encode_plain), (
            misses[~is_plain],
            self._encode_whole,
        ):
            cache_indices[subset] = sum(map(len, word_chunks)) + np.arange(len(subset))
            word_chunks.append(words.take(subset))
            for start in range(0, len(word_chunks[-1]), WORDS_PER_CALL):
                id_chunks.append(
                    encode(
                        np.asarray(
                            word_chunks[-1].slice(start, WORDS_PER_CALL)
                        ).tolist()
                    )
                )
        self._words, self._ids = pa.concat_arrays(word_chunks), RaggedArray.joined(
            id_chunks
        )
        return cache_indices


def _to_ragged(ids: list[list[int]]) -> RaggedArray:
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return RaggedArray.of_lengths(
        np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths
    )


def _letter_encoding_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter and the leading space to its normalized, pre-tokenized form."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    letters = (code for code in range(256) if re.match(PLAIN_WORD_PATTERN, chr(code)))
    return {ord(" "): preprocess(" a").removesuffix("a")} | {
        code: preprocess(chr(code)) for code in letters
    }


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and unambiguous word boundaries."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        is_visible[:-2] & is_newline[1:-1] & (is_letter[2:] | (data[2:] == 0xC3))
    )

    # Two-byte characters from U+00C0 are visible; up to U+00FF, all but U+00D7 and U+00F7 are letters.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_punctuation = reduce(
        np.logical_or, (data[1:] == byte for byte in TRAILING_PUNCTUATION)
    )
    is_boundary[1:-1] |= (
        is_visible[:-1] & ((data[1:] == ord(" ")) | is_newline[1:])
        | is_letter[:-1] & is_punctuation
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
