"""Batch tokenization with a word-level cache, so each distinct word is encoded only once.

BPE never merges across pre-tokens, so a text can be split at any guaranteed pre-token boundary.
Arrow deduplicates the words in a block, the tokenizer encodes only those missing from the worker's
cache, and Arrow gathers the IDs back into text order. Token IDs are represented as little-endian
unsigned 32-bit integers.
"""

import os
import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterloom import storage
from meterloom.llm.batches import binary_array, sizes_to_offsets, raw_bytes

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_VOCABULARY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's  a\tprobe: 1 22,\n\n é  ΟΔΟΣ ́x.\r\nend   'll !\n"
# Matching words tokenize independently when concatenated in any order, and normalization never
# moves a character across their boundaries.
_PLAIN_WORD_PATTERN = re.compile(" [!-~À-ÿ]+")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    with storage.open_reader(f"{folder}/{name}") as file:
        return file.read()


def find_word_boundaries(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the given text offsets plus the guaranteed pre-token boundaries between them.

    A boundary is a space or line feed after a visible ASCII character, or a space before a
    character that cannot be whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    inner = data[1:-1]
    candidates = np.flatnonzero((inner == 0x20) | (inner == 0x0A)) + 1
    before = data[candidates - 1]
    after = data[candidates + 1]
    word_follows = (
        (after > 0x20)
        & ~np.isin(after, _UNICODE_SPACE_LEAD_BYTES)
        & ~is_boundary[candidates + 1]
    )
    can_split = ((before > 0x20) & (before < 0x7F)) | (
        (data[candidates] == 0x20) & word_follows
    )
    is_boundary[candidates[can_split]] = True
    return np.flatnonzero(is_boundary)


class WordEncoder(ABC):
    """Encodes texts word by word, storing the token IDs in a size-bounded cache.

    The block size scales with the cache limit, so a worker uses a small multiple of
    ``remembered_bytes`` of memory.
    """

    def __init__(self, remembered_bytes: int | None = None):
        self._remembered_bytes = remembered_bytes or _REMEMBERED_BYTES
        self.block_bytes = self._remembered_bytes // 12
        self.cuts_words = True
        self._known = pa.record_batch([[], []], _VOCABULARY_SCHEMA)

    @abstractmethod
    def encode_each(self, words: list[str]) -> Sequence[Sequence[int]]:
        """Return the token IDs for each input string."""

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and token IDs for non-null texts, appending ``end_id`` to each if set."""
        offsets, data = raw_bytes(texts)
        boundaries = (
            find_word_boundaries(offsets, data)
            if self.cuts_words
            else np.unique(offsets)
        )
        words = binary_array(boundaries, data).view(pa.string()).dictionary_encode()
        byte_offsets, packed = raw_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        ids = packed.view(ID_TYPE)
        if end_id is None:
            return offsets, ids
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token IDs for distinct words, encoding any cache misses.

        The hash table is built on ``words`` rather than on the larger cache.
        """
        matches = pc.index_in(self._known["word"], words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self._known) + np.arange(len(missing))
        batches = np.split(
            missing, range(_WORDS_PER_CALL, len(missing), _WORDS_PER_CALL)
        )
        cache = pa.concat_batches(
            [self._known, *(self._learn(words.take(batch)) for batch in batches)]
        )
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        self._known = (
            cache
            if cache.nbytes <= self._remembered_bytes
            else cache[: len(cache) // 2]
        )
        return cache["ids"].take(indices)

    def _learn(self, words: pa.StringArray) -> pa.RecordBatch:
        encoded = self.encode_each(words.to_numpy(zero_copy_only=False).tolist())
        ids = np.array(list(chain.from_iterable(encoded)), ID_TYPE)
        packed = binary_array(sizes_to_offsets(list(map(len, encoded))), ids)
        return pa.record_batch([words, packed], _VOCABULARY_SCHEMA)


class JsonTokenizer(WordEncoder):
    """Wraps a Hugging Face ``tokenizers`` tokenizer loaded from JSON. Adds no special tokens.

    Unless ``match_special`` is set, special token strings in the input are encoded as ordinary
    text, so a document cannot inject a separator. Word splitting is disabled if it changes the
    token IDs of a probe text, in which case texts are encoded whole.

    The library's per-text overhead is close to the cost of encoding a word, so plain words are
    concatenated and encoded together, and the resulting IDs are split by offset.
    """

    def __init__(
        self,
        tokenizer_json: bytes,
        match_special: bool = False,
        remembered_bytes: int | None = None,
    ):
        super().__init__(remembered_bytes)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._match_special = match_special
        self._joins_words = False
        _, split_ids = self.encode(pa.array([_PROBE_TEXT]))
        self.cuts_words = split_ids.tolist() == self.encode_each([_PROBE_TEXT])[0]
        if self.cuts_words and not match_special:
            plain_words = _PLAIN_WORD_PATTERN.findall(_PROBE_TEXT)
            self._joins_words = self._encode_joined(plain_words) == self.encode_each(
                plain_words
            )

    def encode_each(self, words: list[str]) -> list[list[int]]:
        # A Spark task has only one core, and encode_special_tokens does not survive pickling.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = not self._match_special
        is_plain = [
            self._joins_words and _PLAIN_WORD_PATTERN.fullmatch(word) for word in words
        ]
        plain_ids = iter(self._encode_joined(list(compress(words, is_plain))))
        other_words = [word for word, plain in zip(words, is_plain) if not plain]
        other_encodings = iter(
            self._tokenizer.encode_batch_fast(other_words, add_special_tokens=False)
        )
        return [
            next(plain_ids) if plain else next(other_encodings).ids
            for plain in is_plain
        ]

    def _encode_joined(self, words: list[str]) -> list[list[int]]:
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        ids = encoding.ids
        starts = [start for start, _ in encoding.offsets]
        boundaries = [
            bisect_left(starts, offset)
            for offset in accumulate(map(len, words), initial=0)
        ]
        return [ids[start:end] for start, end in pairwise(boundaries)]
