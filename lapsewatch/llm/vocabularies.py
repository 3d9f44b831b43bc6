"""Trained tokenizers taken apart into a pre-tokenizer and a counter of pieces."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from lapsewatch.llm.batches import flatten_text_bytes

# Appending this protobuf field to a model file disables the two normalizer options that affect
# the start and end of a text: add_dummy_prefix and remove_extra_whitespaces.
_MID_TEXT_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_SPACE_MARK = "▁"

# Sentinel pre-token representing any added token. No other pre-token is empty.
_ADDED_TOKEN = ""


class SentencePieceTokenizer:
    """A SentencePiece model with byte fallback, as a pre-tokenizer and a counter of pieces."""

    def __init__(self, proto: bytes):
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self._inside = sentencepiece.SentencePieceProcessor(
            model_proto=proto + _MID_TEXT_NORMALIZER_SPEC
        )
        ids = range(self._whole.get_piece_size())
        if not any(map(self._whole.is_byte, ids)):
            raise ValueError(
                "without byte fallback, unknown characters merge across pre-tokens"
            )
        # Safe split points: byte pairs that are never adjacent within a piece or a UTF-8 character.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for piece in (
            self._whole.id_to_piece(i) for i in ids if not self._whole.is_byte(i)
        ):
            piece_bytes = np.frombuffer(
                piece.replace(_SPACE_MARK, " ").encode(), np.uint8
            )
            self._apart[piece_bytes[:-1], piece_bytes[1:]] = False

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts in order, and the count per text."""
        normalized = (self._whole.normalize(text) for text in texts.to_pylist())
        data, offsets = flatten_text_bytes(
            pa.array([text.replace(_SPACE_MARK, " ") for text in normalized])
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pre_tokens, np.diff(np.searchsorted(boundaries, offsets))

    def pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each pre-token."""
        encoded = self._inside.encode(pre_tokens.to_pylist(), num_threads=1)
        return np.fromiter(map(len, encoded), np.int32, len(pre_tokens))


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer, without truncation or padding."""

    def __init__(self, stored: bytes):
        tokenizer = tokenizers.Tokenizer.from_buffer(stored)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if self._splitter is None:
            raise ValueError(
                "without a pre-tokenizer, pieces reach across a whole text"
            )
        if '"prepend_scheme": "first"' in json.dumps(
            json.loads(stored)["pre_tokenizer"]
        ):
            raise ValueError(
                "a pre-tokenizer that marks only a text's first word is not supported"
            )
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "added tokens that depend on their neighbours are not supported"
            )
        self._as_written = _compile_longest_match(
            token.content for token in added_tokens if not token.normalized
        )
        self._as_normal = _compile_longest_match(
            self._normal(token.content) for token in added_tokens if token.normalized
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts in order, and the count per text."""
        split_texts = (
            list(_split_on_added_tokens(self._as_written, text, self._split))
            for text in texts.to_pylist()
        )
        pre_token_lists = pa.array(split_texts, pa.list_(pa.string()))
        return pre_token_lists.values, np.diff(pre_token_lists.offsets.to_numpy())

    def pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each pre-token."""
        strings = pre_tokens.to_pylist()
        counts = (
            1 if pre_token == _ADDED_TOKEN else len(self._model.tokenize(pre_token))
            for pre_token in strings
        )
        return np.fromiter(counts, np.int32, len(strings))

    def _normal(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _split(self, text: str) -> Iterator[str]:
        def pre_tokenize(part: str) -> list[str]:
            return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(part)]

        return _split_on_added_tokens(self._as_normal, self._normal(text), pre_tokenize)


@lru_cache(maxsize=2)
def loaded(stored: bytes) -> SentencePieceTokenizer | JsonTokenizer:
    """Load and cache a tokenizer from the contents of its model file."""
    return (
        JsonTokenizer(stored)
        if stored.startswith(b"{")
        else SentencePieceTokenizer(stored)
    )


def _compile_longest_match(literals: Iterable[str]) -> re.Pattern:
    """Compile a regex that matches the longest of the literals, or nothing if there are none."""
    longest_first = sorted(filter(None, literals), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def _split_on_added_tokens(
    pattern: re.Pattern, text: str, split_fn: Callable[[str], Iterable[str]]
) -> Iterator[str]:
    """Yield a sentinel for each added token, and the output of ``split_fn`` for the other parts."""
    for index, part in enumerate(pattern.split(text)):
        if index:
            yield _ADDED_TOKEN
        if part:
            yield from split_fn(part)
