"""BPE as a streaming transducer with bounded lookahead, and incremental decoding.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (NCMA 2023). Future input can change
only a bounded suffix of the preceding tokens, and the bound is derived from the merge list. The
transducer emits tokens once they fall outside that window, so its state has a fixed size regardless
of word length. Normalisation and pre-tokenization follow the tokenizer file's rules and are applied
to one short slice of text at a time.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from functools import lru_cache
from itertools import count, pairwise, repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import to_token_id_lists, token_ids_to_numpy, map_columns
from tillhouse.llm.tokens import (
    ChunkEncoder,
    has_local_rules,
    has_plain_special_tokens,
    load_tokenizer,
)

SLICE_CHARS = 256
DECODE_STEP = 4096

_TAIL_CHARS = 4
# Characters that normalisation never combines with the preceding character.
_STARTER = re.compile(
    "[!-~\xa1-\u02ff\u0400-\u0482\u4e00-\u9fff\uac00-\ud7a3\U0001f300-\U0001faff]"
)
_UNSUPPORTED = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `text` with token `ids`, matching `tokenizers` with no special tokens added.

    Merges of equal rank apply leftmost first. Empty text yields no ids. Each row is encoded
    independently, regardless of its id. Raises `ValueError` if the tokenizer isn't plain BPE.
    """
    StreamEncoder(tokenizer_path)
    return map_columns(
        docs,
        ["text"],
        "ids array<int>",
        lambda texts: [encode_batch(texts, tokenizer_path)],
    )


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with decoded `text`, matching `tokenizers` with special tokens kept.

    Null and empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    return map_columns(
        df,
        ["ids"],
        "text string",
        lambda id_lists: [decode_batch(id_lists, tokenizer_path)],
    )


def encode_batch(texts: pa.Array, tokenizer_path: str) -> pa.ListArray:
    """Encode one batch like `encode_documents`, for steps that use the ids in the same process."""
    return to_token_id_lists(*_get_encoder(tokenizer_path)(texts))


def decode_batch(id_lists: pa.ListArray, tokenizer_path: str) -> pa.Array:
    """Decode one batch like `decode_documents`, from within a task."""
    decoder = copy(_get_decoder(tokenizer_path))
    texts = []
    for ids in token_ids_to_numpy(id_lists):
        chunks = (
            ids[i : i + DECODE_STEP].tolist() for i in range(0, len(ids), DECODE_STEP)
        )
        texts.append("".join([*map(decoder.feed, chunks), decoder.finish()]))
    return pa.array(texts, pa.string())


class MergeTable:
    """A BPE model's merge rules over token ids, with a sufficient `lookahead` in symbols."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(model.get(option) for option in _UNSUPPORTED):
            raise ValueError(
                f"The model must be BPE without {', '.join(_UNSUPPORTED)}."
            )
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [[self.vocabulary[token] for token in (a, b, a + b)] for a, b in pairs]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._results = [result for _, _, result in rules]
        self.widths, self.lookahead = _compute_widths_and_lookahead(rules)
        self.buffer_size = 2 * (self.lookahead + max(self.widths.values(), default=1))

    def merge(self, symbols: Iterable[str]) -> list[int]:
        """Apply the merge rules to a short symbol sequence and return its token ids."""
        get_rank = self._ranks.get
        no_merge = len(self._results)
        tokens = [self.vocabulary[symbol] for symbol in symbols]
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (min_rank := min(ranks)) < no_merge:
            i = ranks.index(min_rank)
            tokens[i] = merged = self._results[min_rank]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], merged), no_merge)
            if i + 1 < len(tokens):
                ranks[i] = get_rank((merged, tokens[i + 1]), no_merge)
        return tokens


class Transducer:
    """Converts a stream of symbols to tokens, buffering at most `buffer_size` symbols."""

    def __init__(self, table: MergeTable):
        self._table = table
        self.pending = ""

    def feed(self, symbols: str) -> Iterator[int]:
        """Consume more symbols of the current word and yield the tokens that are now final."""
        table, consumed = self._table, 0
        while len(self.pending) + len(symbols) - consumed > table.buffer_size:
            capacity = table.buffer_size - len(self.pending)
            buffer = self.pending + symbols[consumed : consumed + capacity]
            consumed = consumed + capacity
            emitted = 0
            for token in table.merge(buffer):
                end = emitted + table.widths.get(token, 1)
                if end > len(buffer) - table.lookahead:
                    break
                emitted = end
                yield token
            self.pending = buffer[emitted:]
        self.pending += symbols[consumed:]

    def end_word(self) -> list[int]:
        """Flush the buffer and return the word's remaining tokens."""
        rest, self.pending = self.pending, ""
        return (
            self._table.merge([*rest[:-1], rest[-1] + self._table.word_end])
            if rest
            else []
        )


class StreamEncoder:
    """Applies a tokenizer's special token and pre-tokenization rules, then runs a `Transducer`."""

    def __init__(self, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        spec = _load_spec(tokenizer_path)
        if not has_plain_special_tokens(spec):
            raise ValueError(
                "Special tokens must match as they are written, wherever they stand."
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._is_sliceable = has_local_rules(spec)
        self._table = MergeTable(spec["model"])
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> Iterator[int]:
        """Yield each token id of `text` as soon as it is final."""
        transducer = Transducer(self._table)
        for segment in self._special.split(text):
            if segment in self._specials:
                yield self._specials[segment]
                continue
            for symbols, ends_word in self._words(segment):
                yield from transducer.feed(symbols)
                if ends_word:
                    yield from transducer.end_word()

    def _words(self, text: str) -> Iterator[tuple[str, bool]]:
        """Pre-tokenize `text` one slice at a time, yielding `(symbols, ends_word)` pairs.

        The next slice can change the last two words, so they are buffered and split again with it.
        If the last word is long, only its tail is buffered.
        """
        start, buffer = 0, ""
        while self._is_sliceable and (
            boundary := _STARTER.search(text, start + SLICE_CHARS)
        ):
            buffer += self._normalized(text[start : boundary.start()])
            words = self._split(buffer)
            start = boundary.start()
            last_word, (begin, end) = words[-1] if words else ("", (0, 0))
            complete_words = words[:-1] if end - begin > 2 * _TAIL_CHARS else words[:-2]
            yield from ((symbols, True) for symbols, _ in complete_words)
            if end - begin > 2 * _TAIL_CHARS:
                buffer = buffer[end - _TAIL_CHARS :]
                yield last_word[: -len(buffer[:_TAIL_CHARS].encode())], False
            elif complete_words:
                buffer = buffer[complete_words[-1][1][1] :]
        for symbols, _ in self._split(buffer + self._normalized(text[start:])):
            yield symbols, True

    def _normalized(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        if self._splitter is None:
            return [(text, (0, len(text)))]
        return self._splitter.pre_tokenize_str(text)


class StreamDecoder:
    """Incrementally decodes a stream of token ids to text.

    Tracks whether a token has been seen yet and the bytes of any incomplete UTF-8 character.
    """

    def __init__(self, tokenizer_path: str):
        spec = _load_spec(tokenizer_path)
        decoder_type = (spec["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The {decoder_type} decoder is not supported.")
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet() if decoder_type else {}
        self._separator = b"" if decoder_type else b" "
        self._bytes = {
            token_id: (
                bytes(map(alphabet.get, token))
                if set(token) <= alphabet.keys()
                else self._separator + token.encode()
            )
            for token, token_id in (spec["model"]["vocab"] | added_tokens).items()
        }
        self._started, self._unfinished = False, b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode more token ids, buffering any incomplete trailing character."""
        data = self._unfinished + b"".join(map(self._bytes.get, ids, repeat(b"")))
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any truncated character as U+FFFD and reset the decoder for the next stream."""
        rest, self._started, self._unfinished = self._unfinished, False, b""
        return rest.decode(errors="replace")


def _compute_widths_and_lookahead(
    rules: Sequence[Sequence[int]],
) -> tuple[dict[int, int], int]:
    """Return each merged token's width in symbols and how far back future input can change a token.

    Merges apply in rank order. A token is unstable if unread input could have affected it. A merge
    whose right side is the first unstable token makes its left side unstable too; `max_distance`
    holds how far from the end of the input that first unstable token can start.
    """
    merged = {result for _, _, result in rules}
    widths: dict[int, int] = {}
    max_distance: dict[int, int] = {}
    for left, right, result in rules:
        if result in widths or any(
            x in merged and x not in widths for x in (left, right)
        ):
            raise ValueError(
                "Each token must be made by one merge, ahead of those that use it."
            )
        widths[result] = widths.get(left, 1) + widths.get(right, 1)
        max_distance[left] = max(
            max_distance.get(left, 0), widths.get(left, 1) + max_distance.get(right, 0)
        )
        max_distance[result] = max_distance[left]
    return widths, max(max_distance.values(), default=0)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level symbols to bytes; printable bytes keep their code point, others use U+0100+."""
    extra_code_points = count(0x100)
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return {
        chr(byte if byte in printable else next(extra_code_points)): byte
        for byte in range(256)
    }


def _load_spec(tokenizer_path: str) -> dict:
    return json.loads(load_tokenizer(tokenizer_path).to_str())


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_path: str) -> ChunkEncoder:
    encode = StreamEncoder(tokenizer_path).encode
    return ChunkEncoder(
        _load_spec(tokenizer_path), lambda chunks: map(list, map(encode, chunks))
    )


@lru_cache(maxsize=1)
def _get_decoder(tokenizer_path: str) -> StreamDecoder:
    return StreamDecoder(tokenizer_path)
