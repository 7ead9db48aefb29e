"""Cached corpus tokenization whose encoding cost scales with the number of distinct words.

A BPE tokenizer never merges across pre-token boundaries. Texts are therefore split into chunks at
guaranteed boundaries, each distinct chunk is encoded once, and the token ids are gathered with
vectorized operations. The result is identical to encoding each text in full.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, compress, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import from_byte_buffers, to_byte_buffers

CACHE_CHUNKS = 400_000
MAX_CACHED_BYTES = 48
CHUNKS_PER_CALL = 256

# Pre-tokenizers that split before whitespace and between a letter and punctuation.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = (
    _BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
    },
)
# Normalizers that never operate across those boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder`, which defaults to `TOKENIZER_DIR`.

    The path must also be available on the executors.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes batches of texts with `encode`, caching the token ids of recently used chunks.

    `spec` is the tokenizer's JSON config. Unless the tokenizer is known to process words
    independently, each text is a single chunk. The cache has two generations of about
    `CACHE_CHUNKS` entries each.
    """

    def __init__(self, spec: dict, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        reserved_chars = "".join(token["content"] for token in spec["added_tokens"])
        delimiters = set(string.whitespace + string.punctuation) - set(reserved_chars)
        self._breaks = _make_byte_mask(
            "".join(delimiters).encode() if has_local_rules(spec) else b""
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = to_byte_buffers(texts)
        chunk_offsets = self._cut(data, text_offsets)
        dict_array = from_byte_buffers(data, chunk_offsets).dictionary_encode()
        packed_ids = self._look_up(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, id_offsets = to_byte_buffers(
            pa.array(packed_ids, pa.large_binary()).take(dict_array.indices)
        )
        return (
            id_bytes.view("<i4"),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        delimiter_offsets = np.flatnonzero(self._breaks[data[2:]]) + 2
        prev_bytes = data[delimiter_offsets - 1]
        after_wide_space = (prev_bytes > 0x7F) & _make_byte_mask(_WIDE_SPACE_BYTES)[
            data[delimiter_offsets - 2]
        ]
        after_letter = _make_byte_mask(string.ascii_letters.encode())[prev_bytes]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[delimiter_offsets] = np.where(
            data[delimiter_offsets] <= 0x20,
            (prev_bytes > 0x20) & ~after_wide_space,
            after_letter,
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._recent) > CACHE_CHUNKS:
            self._older, self._recent = self._recent, {}
        packed_ids = list(map(self._recent.get, chunks))
        recent_misses = [
            i for i, token_ids in enumerate(packed_ids) if token_ids is None
        ]
        for i in recent_misses:
            packed_ids[i] = self._older.pop(chunks[i], None)
        cache_misses = [i for i in recent_misses if packed_ids[i] is None]
        texts = [chunks[i].decode(errors="replace") for i in cache_misses]
        for i, token_ids in zip(cache_misses, self._encode(texts), strict=True):
            packed_ids[i] = pack(f"<{len(token_ids)}i", *token_ids)
        self._recent.update(
            (chunks[i], packed_ids[i])
            for i in recent_misses
            if len(chunks[i]) <= MAX_CACHED_BYTES
        )
        return packed_ids


@lru_cache(maxsize=1)
def library_encoder(path: str) -> ChunkEncoder:
    """Return a per-process encoder backed by `tokenizers`. Its cache persists across tasks."""
    tokenizer = _BatchTokenizer(load_tokenizer(path))
    return ChunkEncoder(tokenizer.spec, tokenizer.encode)


class _BatchTokenizer:
    """Wraps the `tokenizers` library to encode many short chunks efficiently.

    Per-input overhead is several times the cost of encoding a word, so plain words are concatenated
    into one input. The ids are then split at end-of-word tokens or, if the model has no end-of-word
    suffix, at tokens that start with a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.spec = json.loads(tokenizer.to_str())
        self._tokenizer = tokenizer
        self._joins_words = has_local_rules(self.spec)
        self._word_end = self.spec.pop("model").get("end_of_word_suffix")
        vocabulary = tokenizer.get_vocab()
        self._is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_edge[list(vocabulary.values())] = [
            (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_SPACE_SYMBOL)
            )
            for token in vocabulary
        ]

    def encode(self, chunks: list[str]) -> Iterator[list[int]]:
        for batch in batched(chunks, CHUNKS_PER_CALL):
            word_mask = [
                self._joins_words and x[0] == " " and x[1:].isalpha() for x in batch
            ]
            word_encodings = iter(self._together(list(compress(batch, word_mask))))
            other_encodings = iter(
                self._singly([x for x, is_word in zip(batch, word_mask) if not is_word])
            )
            yield from (
                next(word_encodings if is_word else other_encodings)
                for is_word in word_mask
            )

    def _singly(self, chunks: list[str]) -> list[list[int]]:
        return [
            x.ids
            for x in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ]

    def _together(self, words: list[str]) -> list[list[int]]:
        [token_ids] = self._singly(["".join(words)])
        boundaries = np.flatnonzero(self._is_edge[token_ids])
        offsets = (
            [0, *(boundaries + 1).tolist()]
            if self._word_end
            else [*boundaries.tolist(), len(token_ids)]
        )
        if len(offsets) != len(words) + 1:
            return self._singly(words)
        return [token_ids[start:end] for start, end in pairwise(offsets)]


def has_plain_special_tokens(spec: dict) -> bool:
    """Return whether special tokens are matched regardless of the surrounding text."""
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return not any(
        token[option] for token in spec["added_tokens"] for option in options
    )


def has_local_rules(spec: dict) -> bool:
    """Return whether the tokenizer is known to process each word independently."""
    normalizer = spec["normalizer"] or {"normalizers": []}
    return (
        spec["pre_tokenizer"] in _LOCAL_PRE_TOKENIZERS
        and all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and has_plain_special_tokens(spec)
    )


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
