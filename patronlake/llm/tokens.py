"""Encode text as token ids using a Hugging Face tokenizers vocabulary file.

Tokenizer merges never cross word boundaries, and words repeat throughout a corpus. Texts are therefore split
at those boundaries, only words missing from the worker's cache are tokenized, and the ids are reassembled.
The output is identical to the library's, at a fraction of the cost.
"""

import os
from array import array
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from patronlake.llm.arrays import (
    read_uint64_prefixes,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    release_memory,
    splitmix64,
    split_by_weight,
    iter_text_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker cache limits. An entry takes 44 bytes if token ids fit in 16 bits, otherwise 64. Words that exceed
# the byte or token limit are not cached.
_MOST_KNOWN_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 23
_MAX_TOKENS_PER_WORD = 9

_BYTES_PER_CALL = 2048

# Unicode noncharacter used to delimit uncached words within a single tokenizer call.
_SEPARATOR = "\uffff"

_PROBE_TEXT = (
    "It's  a test,\n\nisn't it?! Ünïcode\xa0 text \u2003 12.5% (of all).\tEnd  "
)


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _build_byte_mask(ascii_letters.encode())
_WORD_ENDS = _build_byte_mask(b'\n!"#$%&()*,.:;?')
# UTF-8 lead bytes of all Unicode whitespace. Some non-whitespace characters match too.
_MAYBE_SPACE = _build_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class DocumentEncoder:
    """Serializable encoder that tokenizes texts without adding special tokens and appends `end_id` to each.

    The vocabulary file is read on the driver and broadcast. If `plain_specials` is set, special token
    strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, plain_specials: bool = False
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        probe_cache = _WordCache(tokenizer_json, plain_specials, cuts_words=True)
        self.end_id = end_id
        self.largest_id = max(end_id, *probe_cache.tokenizer.get_vocab().values())
        settings = (
            tokenizer_json,
            plain_specials,
            probe_cache.is_faithful(),
            np.min_scalar_type(self.largest_id),
        )
        self._shared = spark.sparkContext.broadcast({"settings": settings})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        # Workers reuse broadcast values across tasks, so a cache stored there is reused too.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            worker_state["cache"] = _WordCache(*worker_state["settings"])
        all_ids = [np.empty(0, TOKEN_ID_DTYPE)]
        counts = [np.empty(0, np.int64)]
        for ids, offsets in map(worker_state["cache"].encode, iter_text_batches(texts)):
            all_ids.append(np.insert(ids, offsets[1:], self.end_id))
            counts.append(np.diff(offsets) + 1)
        return np.concatenate(all_ids), np.concatenate(counts)


class _WordCache:
    """Tokenizer with a fixed-size, direct-mapped word cache. A miss evicts the entry in the word's slot."""

    def __init__(
        self,
        tokenizer_json: str,
        plain_specials: bool,
        cuts_words: bool,
        dtype: np.dtype = TOKEN_ID_DTYPE,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._plain_specials = plain_specials
        self._cuts_words = cuts_words
        self._known_words = np.zeros((_MOST_KNOWN_WORDS, 3), np.uint64)
        self._known_ids = np.zeros((_MOST_KNOWN_WORDS, 1 + _MAX_TOKENS_PER_WORD), dtype)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The base tokenizer defined by the vocabulary file."""
        return self._load()

    def is_faithful(self) -> bool:
        """Check that word-by-word encoding matches whole-text encoding on a probe text.

        Tokenizers that fail the check, e.g. by adding a prefix space, must be given whole texts.
        """
        special_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(
            f"a{special}b {special} " for special in special_tokens
        )
        return self.encode(pa.array([probe]))[0].tolist() == self._encode_alone(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._find_cuts(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _find_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: between texts, before a word's leading space, and between a letter and punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data) > 1:
            is_boundary[:-2] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= _LETTERS[data[:-1]] & _WORD_ENDS[data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any misses. `words` must be distinct."""
        data, offsets = flatten_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # The cache key is the word's raw bytes, with its length in the last byte.
        parts = [
            read_uint64_prefixes(
                data, (starts + pos).clip(max=len(data)), (lengths - pos).clip(0)
            )
            for pos in (0, 8, 16)
        ]
        parts[2] |= lengths.astype(np.uint64) << 56
        keys = np.stack(parts, axis=1)
        fits_key = lengths <= _MAX_CACHED_WORD_BYTES
        slots = (
            splitmix64(parts[0] + splitmix64(parts[1] + splitmix64(parts[2])))
            % _MOST_KNOWN_WORDS
        ).view(np.int64)

        is_hit = fits_key & (self._known_words[slots] == keys).all(axis=1)
        cached = self._known_ids[slots[is_hit]]
        misses = np.flatnonzero(~is_hit)
        miss_ids, miss_counts = self._encode_together(
            words.take(misses).to_pylist(), lengths[misses]
        )
        counts = np.empty(len(words), np.int64)
        counts[is_hit], counts[misses] = cached[:, 0], miss_counts
        id_offsets = counts_to_offsets(counts)
        ids = np.empty(id_offsets[-1], TOKEN_ID_DTYPE)
        ids[np.repeat(is_hit, counts)] = cached[:, 1:][
            np.arange(_MAX_TOKENS_PER_WORD) < cached[:, :1]
        ]
        ids[np.repeat(~is_hit, counts)] = miss_ids

        cacheable = misses[fits_key[misses] & (miss_counts <= _MAX_TOKENS_PER_WORD)]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._known_words[slots[to_cache]], self._known_ids[slots[to_cache], 0] = (
            keys[to_cache],
            counts[to_cache],
        )
        flat_indices = concat_ranges(
            slots[to_cache] * self._known_ids.shape[1] + 1, counts[to_cache]
        )
        self._known_ids.put(
            flat_indices, ids[concat_ranges(id_offsets[to_cache], counts[to_cache])]
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _encode_together(
        self, words: list[str], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches and return the concatenated ids and the token count per word."""
        sep_id = self._parting.token_to_id(_SEPARATOR)
        ids = array("I")
        for start, stop in split_by_weight(lengths, _BYTES_PER_CALL):
            joined = _SEPARATOR.join([*words[start:stop], ""])
            if joined.count(_SEPARATOR) == stop - start:
                ids.fromlist(
                    self._parting.encode_batch_fast([joined], add_special_tokens=False)[
                        0
                    ].ids
                )
            else:
                ids.extend(
                    token
                    for word in words[start:stop]
                    for token in (*self._encode_alone(word), sep_id)
                )
        sep_positions = np.flatnonzero(np.asarray(ids) == sep_id)
        return np.delete(ids, sep_positions), np.diff(sep_positions, prepend=-1) - 1

    def _encode_alone(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _parting(self) -> Tokenizer:
        """A tokenizer with the separator registered as an added token, so input is split on it first."""
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        release_memory()
        return tokenizer

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
