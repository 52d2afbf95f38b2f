"""Encode blocks of texts with the ``tokenizers`` library, tokenizing each distinct word once."""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from propensa.llm import arrays

# Per-worker size limit for the cache of words and their token ids.
MAX_MEMO_BYTES = 48 * 1024**2

_WORDS_PER_SEQUENCE = 256
_SEQUENCES_PER_CALL = 64


class BlockEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A plain byte-level BPE never merges across word boundaries, so texts are split into words and
    each word's token ids are cached across blocks. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset. Texts must not be null."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._token_bytes is None:
            id_lists = self._encode_each([[text] for text in texts.to_pylist()])
            text_bounds = slice(None)
        else:
            data, offsets = arrays.flatten_bytes(texts)
            split_points = np.flatnonzero(self._may_cut(texts, data, offsets))
            word_indices, distinct_words = arrays.dictionary_encode(
                arrays.unflatten_bytes(data, split_points)
            )
            id_lists = self._ids_of(distinct_words).take(word_indices)
            text_bounds = np.searchsorted(split_points, offsets)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[text_bounds]

    def _may_cut(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of positions where the pre-tokenizer splits regardless of wider context."""
        padded = np.concatenate(
            [[0, 0], data, [0, 0]], dtype=np.uint8, casting="unsafe"
        )
        prev2, prev1, current, next1 = (slice(i, i + len(data) + 1) for i in range(4))
        is_letter = (padded | 0x20) - ord("a") < len(string.ascii_lowercase)
        is_graphic = (padded > 0x20) & (padded < 0x7F)
        is_visible = _is_visible(padded)
        prev_is_accented = (padded[prev2] == 0xC3) & ((padded[prev1] | 0x20) != 0xB7)
        can_split = (padded[current] == ord(" ")) & is_visible[next1]
        can_split |= (
            (is_letter[prev1] | prev_is_accented)
            & ~is_letter[current]
            & (padded[current] < 0x80)
        )
        can_split |= (
            is_graphic[prev2] & (padded[prev1] == ord("\n")) & is_visible[current]
        )
        can_split |= is_graphic[prev1] & (padded[current] == ord(" "))
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring_regex(texts, rf"\Q{token}\E")):
                can_split[offsets[row] : offsets[row + 1]] = False
        can_split[offsets] = True
        return can_split

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        known_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if (
            known_ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= MAX_MEMO_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = known_ids
        return known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then use byte offsets to split the token ids by word.

        A word starting with a space and a visible character is concatenated with the previous one:
        the pre-tokenizer splits there anyway, and one long string is cheaper than many short ones.
        """
        data, offsets = arrays.flatten_bytes(words)
        starts = offsets[:-1]
        merge_with_prev = (data[starts] == ord(" ")) & _is_visible(
            data.take(starts + 1, mode="clip")
        )
        merge_with_prev &= np.diff(offsets) > 1
        merge_with_prev[::_WORDS_PER_SEQUENCE] = False
        chunks = arrays.unflatten_bytes(
            data, np.append(starts[~merge_with_prev], len(data))
        )
        strings = chunks.view(pa.large_string()).to_pylist()
        seq_starts = range(0, len(strings), _WORDS_PER_SEQUENCE)
        ids = self._encode_each(
            [strings[i : i + _WORDS_PER_SEQUENCE] for i in seq_starts]
        ).values
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return arrays.lists_from_offsets(ids, np.searchsorted(token_offsets, offsets))

    def _encode_each(self, sequences: list[list[str]]) -> pa.ListArray:
        batches = [self._known_ids[:0]]
        for i in range(0, len(sequences), _SEQUENCES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                sequences[i : i + _SEQUENCES_PER_CALL],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return pa.concat_arrays(batches)


def _is_visible(data: np.ndarray) -> np.ndarray:
    # 0xC3 is the UTF-8 lead byte of accented Latin letters, U+00D7 and U+00F7; none is whitespace.
    return ((data > 0x20) & (data < 0x7F)) | (data == 0xC3)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    lengths = {i: len(token) for token, i in config["model"]["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)], np.int32)
