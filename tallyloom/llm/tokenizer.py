"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyloom.llm.batches import iter_text_chunks

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabulary files store without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# (lowest lead byte, highest lead byte, length in bytes) of UTF-8 characters that are never whitespace.
_NON_WHITESPACE_UTF8_RANGES = (
    (0x21, 0x7E, 1),
    (0xC3, 0xDF, 2),
    (0xE0, 0xE0, 3),
    (0xE4, 0xEF, 3),
)
_LONG_WORD_BYTES = 512
# Larger batches mean fewer words to encode overall, but a batch uses about ten times its size in memory.
_BATCH_BYTES = 4 * 1024**2
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


def read_tokenizer(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses a fast path that is about ten times faster. Its tokens never span a word and the
    following space, so texts are split at that boundary and each distinct word is encoded once, using ``tiktoken``
    with the same vocabulary. Words that contain added tokens, and very long words (which take quadratic time in
    ``tiktoken``), fall back to ``tokenizers``. All other tokenizer types always use the fallback.
    """

    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        self._general.no_truncation()
        self._general.no_padding()
        self._added = [
            token.content for token in self._general.get_added_tokens_decoder().values()
        ]
        self._fast = None
        if ranks := _extract_byte_ranks(json.loads(definition)):
            # With no special tokens, ``tiktoken`` stops at every byte to check for one. This dummy is never allowed.
            dummy = {"<|unused|>": self._general.get_vocab_size()}
            self._fast = tiktoken.Encoding(
                "bpe",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=dummy,
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null text."""
        for batch in iter_text_chunks(
            pc.fill_null(texts.cast(pa.large_string()), ""), _BATCH_BYTES, len(texts)
        ):
            ids = (
                self._by_distinct_words(batch)
                if self._fast
                else self._one_by_one(batch)
            )
            yield from np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _by_distinct_words(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        offsets, data = _get_offsets_and_bytes(texts)
        is_split = np.append(data == ord(" "), True)
        spaces = np.flatnonzero(is_split)
        is_split[spaces[~_follows_non_whitespace(data, spaces)]] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(splits, offsets)), ids.values
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        offsets, data = _get_offsets_and_bytes(words)
        # Words that start with a space and don't end in whitespace can be concatenated without changing their tokens.
        use_fast = _follows_non_whitespace(data, offsets[1:]) & (
            data[offsets[:-1]] == ord(" ")
        )
        use_fast &= np.diff(offsets) < _LONG_WORD_BYTES
        for token in self._added:
            use_fast &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        offsets, data = _get_offsets_and_bytes(words.filter(use_fast))
        ids = self._fast.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        fast_ids = pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right"), ids
        )
        indices = (
            np.where(use_fast, use_fast.cumsum(), len(fast_ids) + (~use_fast).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [fast_ids, self._one_by_one(words.filter(~use_fast))]
        ).take(indices)

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = (
            self._general.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            _TOKEN_IDS_TYPE,
        )


def _get_offsets_and_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's offsets, rebased to zero, and the bytes they index into."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions whose preceding character is guaranteed not to be whitespace."""
    mask = np.zeros(len(positions), bool)
    padded = np.pad(data, (3, 0))
    for low, high, length in _NON_WHITESPACE_UTF8_RANGES:
        lead_byte = padded[3 - length :][positions]
        mask |= (low <= lead_byte) & (lead_byte <= high)
    return mask


def _extract_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    unsupported = [
        definition["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    for added in definition["added_tokens"]:
        unsupported += [
            " " in added["content"],
            added["lstrip"],
            added["rstrip"],
            added["single_word"],
        ]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=256)
    )
    if ids != sorted(set(ids)) or not all(
        chr(code) in model["vocab"] for code in byte_decoder
    ):
        return None
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
