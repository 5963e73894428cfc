"""Fast, cached tokenization that produces exactly the same ids as the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, so texts are split at those boundaries and the
library is called only for fragments that are not already in the worker's cache.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from crosstab_metrics.llm.arrays import RaggedArray, deduplicate_sorted, utf8_bytes
from crosstab_metrics.llm.words import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_FRAGMENTS_PER_CALL = 512

# The last two UTF-8 bytes of each non-ASCII whitespace character (all are below U+3001).
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def get_vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Pass the path of {name}, or name its folder in TOKENIZER_DIR"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


class TokenEncoder:
    """Encodes full texts without adding special tokens. Executors don't need the tokenizer file."""

    def __init__(self, path: str | None = None):
        self._tokenizer = Tokenizer.from_file(
            path or get_vocabulary_path(DEFAULT_TOKENIZER)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.dtype = np.min_scalar_type(self.vocabulary_size)
        self._cache = WordCache()
        self._cuts_between = _build_safe_split_table(self._tokenizer)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        data = utf8_bytes(texts)
        split_offsets = deduplicate_sorted(
            np.concatenate([self._inner_cuts(data.values), data.offsets])
        )
        fragments = (
            RaggedArray(data.values, split_offsets).to_binary().dictionary_encode()
        )
        codes = RaggedArray(
            fragments.indices.to_numpy(), np.searchsorted(split_offsets, data.offsets)
        )
        return codes.expand(
            self._cache.rows_for(fragments.dictionary, self._encode_fragments)
        )

    def _inner_cuts(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        candidates = np.flatnonzero(self._cuts_between[byte_pairs])
        return (
            candidates[~np.isin(byte_pairs[candidates - 1], _MULTIBYTE_SPACE_SUFFIXES)]
            + 1
        )

    def _encode_fragments(self, fragments: pa.Array) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = (
                fragments[start : start + _FRAGMENTS_PER_CALL]
                .cast(pa.string())
                .to_pylist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return RaggedArray.of_lengths(np.array(ids, self.dtype), lengths)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be split without changing the token ids.

    Only plain byte-level BPE has safe split points; other tokenizers receive unsplit texts.
    """
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        whitespace, letters, punctuation = (
            list(chars.encode())
            for chars in (string.whitespace, string.ascii_letters, string.punctuation)
        )
        can_split[ord(" ") + 1 :, whitespace] = True
        can_split[np.ix_(letters, punctuation)] = True
        for token in added_tokens:
            token_bytes = list(token.content.encode())
            can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split.ravel()
