"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from freightpaths.llm.support.arrays import (
    lengths_to_bounds,
    pack_ragged,
    slice_by_weight,
    concat_ranges,
    rebatch_by_text_size,
    unpack_ragged,
)

#: Size limit for cached words and their token ids. When it is exceeded, the newer half is evicted.
MEMO_BYTES = 48 << 20

_BYTES_PER_CALL = 1 << 12
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges a space with a preceding visible character, or
    punctuation with a preceding letter or digit. Texts are split at these boundaries, except inside added
    tokens, and the ids of the resulting words are cached. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(self._tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        # With no added tokens, fall back to a byte that never occurs in UTF-8.
        self._added = re.compile(
            b"|".join(
                map(re.escape, sorted(added_tokens.values(), key=len, reverse=True))
            )
            or b"\xff"
        )
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, dtype)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts as a ragged array of token ids. Nulls are treated as empty strings."""
        split_batches = [
            self._cut(batch["text"])
            for batch in rebatch_by_text_size([pa.record_batch({"text": texts})])
        ]
        dict_encoded = (
            pa.chunked_array([words for words, _ in split_batches])
            .dictionary_encode()
            .combine_chunks()
        )
        cache_indices = self._entries(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        ids, lengths, offset = [], [], 0
        for batch_words, text_bounds in split_batches:
            batch_cache_indices = cache_indices[
                word_indices[offset : offset + len(batch_words)]
            ]
            starts = self._bounds[batch_cache_indices]
            counts = self._bounds[batch_cache_indices + 1] - starts
            ids.append(self._ids[concat_ranges(starts, counts)])
            lengths.append(np.diff(lengths_to_bounds(counts)[text_bounds]))
            offset += len(batch_words)
        return np.concatenate(ids), lengths_to_bounds(np.concatenate(lengths))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, and return the words and each text's starting word index."""
        data, offsets = unpack_ragged(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack_ragged(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where the text can be split without changing its token ids."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
            prev_byte = data[space_offsets - 1]
            lead_byte = data[space_offsets - 2]
            # Two-byte characters from U+00C0 onward are also never whitespace.
            is_safe[space_offsets] = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
                lead_byte >= 0xC3
            ) & (lead_byte <= 0xDF)
            punctuation_offsets = (
                np.flatnonzero(
                    np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
                )
                + 1
            )
            is_safe[punctuation_offsets] = _IS_ALPHANUMERIC[
                data[punctuation_offsets - 1]
            ]
            for token in self._added.finditer(data.tobytes()):
                is_safe[token.start() + 1 : token.end()] = False
        return is_safe

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > MEMO_BYTES:
            self._words = self._words[: len(self._words) // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        ids, counts = [self._ids], [np.diff(self._bounds)]
        for batch_slice in slice_by_weight(
            pc.binary_length(uncached_words).to_numpy(), _BYTES_PER_CALL
        ):
            batch_ids, batch_counts = self._ask(uncached_words[batch_slice])
            ids.append(batch_ids)
            counts.append(batch_counts)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_bounds(
            np.concatenate(counts)
        )
        return cache_indices

    def _ask(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words``, and return their concatenated ids and the token count of each word.

        Encoding one long text costs half as much as encoding each word, so words are joined at safe split points.
        """
        data, offsets = unpack_ragged(words)
        texts = (
            pack_ragged(data, offsets[~self._safe_cuts(data)[offsets]])
            .cast(pa.string())
            .to_pylist()
        )
        ids_per_text = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self._ids.dtype)
        if not self._may_cut:
            return ids, np.array([len(text_ids) for text_ids in ids_per_text])
        return ids, np.diff(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level BPE with the standard split regex and one token character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            model.token_to_id(symbol) is not None for symbol in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
