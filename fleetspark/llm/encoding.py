"""Encode Arrow arrays of texts as token ids, using a ``tokenizers`` vocabulary."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetspark.llm.words import Ragged, counts_to_bounds, to_list_array

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Latin, Greek or Cyrillic letters after an optional space: never split by the pre-tokenizer.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# The representation of the zero byte in byte-level vocabularies.
_ZERO_BYTE = "\u0100"

_REMEMBERED_BYTES = 16 * 1024 * 1024
_ENCODE_BATCH_SIZE = 128


def resolve_vocabulary_path(vocabulary: str | None, default_name: str) -> Path:
    """Return the ``vocabulary`` path, falling back to ``default_name`` in ``TOKENIZER_DIR``."""
    if vocabulary:
        return Path(vocabulary)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def _is_plain_byte_level(settings: dict) -> bool:
    """Check for byte-level BPE with the default split pattern and no zero byte in any merge."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _ZERO_BYTE in token] == [_ZERO_BYTE]
        and all(token["special"] for token in settings.get("added_tokens", ()))
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-tokenizer boundaries; return the chunks and per-text bounds.

    Splits occur before a word's leading space, between an ASCII letter and a following ASCII
    non-letter, and after a newline with no adjacent whitespace.
    """
    text_offsets = counts_to_bounds(pc.binary_length(texts).to_numpy())
    buffer = pc.binary_join(to_list_array([0, len(texts)], texts), "")[0].as_buffer()
    data = np.pad(np.frombuffer(buffer, np.uint8), (0, 1))
    is_boundary = np.zeros(len(data), dtype=bool)
    is_boundary[text_offsets] = True
    spaces, newlines = (np.flatnonzero(data == ord(char)) for char in " \n")
    is_boundary[
        spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    follows_non_space = (data[newlines - 1] > 0x20) & (data[newlines - 1] < 0x80)
    is_boundary[
        newlines[follows_non_space & ~_IS_WHITESPACE_LEAD_BYTE[data[newlines + 1]]] + 1
    ] = True
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    )
    return chunks, np.searchsorted(offsets, text_offsets)


def _ids(tokenizer, texts: pa.Array) -> Ragged:
    token_ids = [
        encoded.ids
        for batch in batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
        for encoded in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    bounds = counts_to_bounds(list(map(len, token_ids)))
    return Ragged(
        np.fromiter(chain.from_iterable(token_ids), np.uint32, bounds[-1]), bounds
    )


class Encoder:
    """Encodes texts without special tokens, treating any in the input as ordinary text.

    If the vocabulary allows it, each distinct word is tokenized only once and the result is stored
    in a size-limited cache. Caching does not affect the token ids.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._merger = None
        if _is_plain_byte_level(json.loads(vocabulary)):
            self._merger = Tokenizer(tokenizer.model)
            self._merger.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )

    def _of_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no splitting in bulk, terminating each with a zero byte."""
        terminated = pc.binary_join_element_wise(words, "", "\0")
        batches = to_list_array(
            [*range(0, len(words), _ENCODE_BATCH_SIZE), len(words)], terminated
        )
        ids = _ids(self._merger, pc.binary_join(batches, "")).values
        ends = np.flatnonzero(ids == self._merger.token_to_id(_ZERO_BYTE))
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _of_new(self, chunks: pa.Array) -> pa.ListArray:
        is_plain = np.array(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN), dtype=bool
        )
        other_ids = _ids(self._tokenizer, chunks.filter(~is_plain))
        encoded = [
            to_list_array(other_ids.bounds, other_ids.values),
            self._of_plain_words(chunks.filter(is_plain)),
        ]
        positions = np.where(
            is_plain, len(encoded[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids as uint32 values. Null texts produce no tokens."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._merger is None:
            return _ids(self._tokenizer, texts)
        (chunks, bounds), num_cached = _split_into_chunks(texts), len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [self._ids, self._of_new(dict_encoded.dictionary[num_cached:])]
        )
        # Frequent words are seen early, so freezing the cache once it is full costs little.
        if dict_encoded.dictionary.nbytes + id_lookup.nbytes <= _REMEMBERED_BYTES:
            self._known, self._ids = dict_encoded.dictionary, id_lookup
        ids = id_lookup.take(dict_encoded.indices[num_cached:])
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy()[bounds])
