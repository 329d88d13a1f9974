"""Fast encoding with a ``tokenizers`` file, using a per-word cache of token ids."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.errors import InvalidArgument
from orderloom.llm.words import WordCache, buffers

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.arange(256) > 0x20
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidArgument(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is encoded once. Texts are encoded whole for any other tokenizer, or when
    they contain one of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memo = WordCache(self._encode_all)
        self._cuts_words = _never_merges_words(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the text offsets, including the end offset."""
        content, text_offsets = buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_words:
            is_boundary[_find_word_boundaries(content, text_offsets)] = True
        for token in self._added:
            for text_index in pc.indices_nonzero(
                pc.match_substring(texts, token)
            ).to_pylist():
                is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = (
                    False
                )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        arrow_buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, arrow_buffers
        )
        token_ids, word_offsets = self._memo.expand(
            words.dictionary_encode(), TOKEN_ID_DTYPE
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def worker_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from tokenizer JSON, single-threaded by default as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(tokenizer_json))


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    is_separator = (content == ord(" ")) | (content == ord("\n"))
    is_separator[text_offsets[text_offsets > 0] - 1] = False
    separators = np.flatnonzero(is_separator)
    separators = separators[_IS_WORD_START[content[separators + 1]]]
    # A space attaches to the following word, whereas a newline is split off on its own.
    line_starts = separators[content[separators] == ord("\n")] + 1
    is_letter = (content | 0x20) - ord("a") < 26
    word_ends = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)) + 1
    )
    return np.concatenate([separators, line_starts, word_ends])


def _never_merges_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
