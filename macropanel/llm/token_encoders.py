"""Encode Arrow batches of texts as token ids with the ``tokenizers`` library."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from macropanel.llm.arrays import iter_bounded_slices
from macropanel.llm.texts import WHITESPACE, split

MEMO_BYTES = 64 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The library holds several hundred bytes per token and per text until a call returns.
_ENCODE_BATCH_BYTES = 2**18
_WORDS_PER_LINE = 128
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-z])([!-/:;?]+)$"
_PROBE_TEXT = " It's  2 o'clock,\tZoë.\r\nwait\f...\v(ok) done. so?! it' \n"


class TextEncoder:
    """Encodes each text as a whole, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Invalid UTF-8 decodes to the replacement character."""
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for rows in iter_bounded_slices(
            pc.binary_length(texts).to_numpy() + 8, _ENCODE_BATCH_BYTES
        ):
            strings = _decode_texts(texts[rows])
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode the distinct words with ``encode_fn`` and concatenate their ids for each text."""
    words = split(texts, WHITESPACE)
    codes, distinct_words = words.encode()
    ids_per_word = encode_fn(distinct_words).take(codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.bounds), ids_per_word.values
    )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    Requires a tokenizer that drops whitespace and splits trailing punctuation from words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.largest_id() + 1, bool)
        for token, token_id in self.tokenizer.get_vocab().items() if suffix else ():
            self.ends_word[token_id] = token.endswith(suffix)

    def suits_tokenizer(self) -> bool:
        """Check that per-word and whole-text encoding agree on edge cases and special tokens."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *added_tokens], pa.binary())
        return self.encode(probe) == super().encode(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(texts, self._encode_with_marks)

    def _encode_with_marks(self, words: pa.Array) -> pa.ListArray:
        separated = pc.replace_substring_regex(
            words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        return _encode_by_word(separated, self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch, which has far fewer words than the cache.
        batch_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        strings = np.array(_decode_texts(words.take(misses)), object)
        is_plain = np.fromiter(map(str.isalpha, strings), bool) & self.ends_word.any()
        plain_idx = misses[is_plain]
        other_idx = misses[~is_plain]
        new_ids = self._encode_plain(strings[is_plain]), super().encode(
            words.take(other_idx)
        )
        misses = np.append(plain_idx, other_idx)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, *new_ids])

        ids = self.ids.take(cache_idx)
        if self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            self.words, self.ids = words, ids
        return ids

    def _encode_plain(self, words: np.ndarray) -> pa.ListArray:
        """Encode alphabetic words in space-joined lines and split the ids at end-of-word tokens.

        Falls back to word-by-word encoding for a line in which a word has several such tokens.
        """
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _WORDS_PER_LINE):
            line = words[start : start + _WORDS_PER_LINE]
            encoded = self.tokenizer.encode_batch_fast(
                [" ".join(line)], add_special_tokens=False
            )
            ids = np.array(encoded[0].ids, np.uint32)
            offsets = np.flatnonzero(np.append(True, self.ends_word[ids])).astype(
                np.int32
            )
            if len(offsets) == len(line) + 1:
                id_arrays.append(pa.ListArray.from_arrays(offsets, ids))
            else:
                id_arrays.append(super().encode(pa.array(line, pa.binary())))
        return pa.concat_arrays(id_arrays)
