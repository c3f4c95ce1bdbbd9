"""Encode texts to token ids with a per-word cache, matching the tokenizer's output exactly."""

import os
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Bytes of text to encode at a time.
SLICE_BYTES = 4 << 20

_CACHED_WORDS = 1 << 20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# UTF-8 bytes of an optional space plus Latin-1 letters, which the byte-level regex never splits.
_PLAIN_WORD_PATTERN = r"^ ?([A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer definition, shipped with each task, and its end-of-document id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Encoding":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded words.

    Texts are split into words only for plain byte-level tokenizers, and otherwise encoded whole.
    """

    def __init__(self, encoding: Encoding):
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_level = _is_plain_byte_level(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._letter = _build_byte_lookup(ascii_letters.encode())
        in_added_token = _build_byte_lookup("".join(added_tokens).encode())
        self._ends_letters = (np.arange(256) < 128) & ~self._letter & ~in_added_token
        unsafe_bytes = _MULTIBYTE_SPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        self._visible = (np.arange(256) > ord(" ")) & ~_build_byte_lookup(unsafe_bytes)
        # The empty word is the end-of-document sentinel.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = np.array([encoding.end_id], ID_TYPE)
        self._bounds = np.array([0, 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets.

        Nulls are treated as empty. Special tokens are not added, but any in the text get their ids.
        """
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            self._token_edges(data)
            if self._byte_level
            else np.zeros(len(data) + 1, bool)
        )
        # Clear the boundary before each text's last byte, as its lookahead read the next text.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        word_starts = np.flatnonzero(is_boundary)
        end_indices = np.searchsorted(word_starts, text_offsets[1:])
        cache_indices = self._entries(
            to_binary_array(data, np.insert(word_starts, end_indices, text_offsets[1:]))
        )
        token_counts = np.diff(self._bounds)[cache_indices]
        token_ids = self._ids[concat_ranges(self._bounds[cache_indices], token_counts)]
        return (
            token_ids,
            sizes_to_offsets(token_counts)[
                np.append(0, end_indices + np.arange(1, len(text_offsets)))
            ],
        )

    def _token_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where the byte-level regex splits regardless of context.

        Splits occur after a run of letters, before a space or newline that precedes a visible
        character, and after such a newline. Offsets in or next to added tokens are excluded.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        current_bytes = data[:-1]
        next_is_visible = self._visible[data[1:]]
        newline_splits = (current_bytes == ord("\n")) & next_is_visible
        is_boundary[1 : len(data)] = (
            newline_splits | self._letter[current_bytes] & self._ends_letters[data[1:]]
        )
        is_boundary[: len(current_bytes)] |= (
            newline_splits | (current_bytes == ord(" ")) & next_is_visible
        )
        return is_boundary

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if len(self._words) > _CACHED_WORDS or len(self._ids) > 8 * _CACHED_WORDS:
            self._forget_later_half()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_array.dictionary
        self._remember(self._words[num_cached:])
        return dict_array.indices.to_numpy()[num_cached:]

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache new words. Plain words go directly to the model, which is 3x as fast."""
        plain_mask = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._byte_level
        )
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        end_offsets = []
        for word, is_plain in zip(words.to_numpy(False), plain_mask.tolist()):
            if is_plain:
                byte_level_word = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                token_ids += [token.id for token in tokenize(byte_level_word)]
            else:
                text = word.decode(errors="replace")
                token_ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            end_offsets.append(len(token_ids))
        self._bounds = np.append(
            self._bounds, np.array(end_offsets, np.int64) + len(self._ids)
        )
        self._ids = np.append(self._ids, np.array(token_ids, ID_TYPE))

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        self._words = self._words[: (len(self._words) + 1) // 2]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.split() == [token.content] for token in added_tokens)
    )


def _build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))
