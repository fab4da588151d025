"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The split pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short Latin, Greek and Cyrillic words, which are handled the same across Unicode versions.
ORDINARY_WORD = r"^[\x00-\x{52F}]{1,64}$"
SEPARATOR = chr(0xFFFF)
TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Vocabulary:
    """A tokenizer file, loaded once so that it can be shipped to executors."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.ranks = _byte_ranks(config) if _is_plain_byte_bpe(config) else None


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with no extra options and with token IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    extra_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(extra_options) and merge_ids == list(
        range(256, 256 + len(merge_ids))
    )


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to IDs. The file encodes non-printable bytes as code points from 256 up."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(non_printable, 256))
    n_ranks = 256 + len(config["model"]["merges"])
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank < n_ranks
    }


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    With plain byte-level BPE, no token spans a word and the space after it. In that case each
    distinct word is encoded only once, and ordinary words go through ``tiktoken`` with the same
    merges. Together these optimizations give a 10x speedup.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._tokenizer = None
        self._added_token = "|".join(
            map(re.escape, [SEPARATOR, *vocabulary.added_tokens])
        )
        self._merger = vocabulary.ranks and tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={SEPARATOR: len(vocabulary.ranks)},
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text. Texts must be valid UTF-8."""
        if not self._merger:
            return [
                ids.values.to_numpy()
                for ids in self._one_by_one(pa.array(texts, pa.string()))
            ]
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = _find_word_boundaries(
            np.frombuffer(content, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        return np.split(ids.values.to_numpy(), token_offsets[1:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_ordinary = pc.and_not(
            pc.match_substring_regex(words, ORDINARY_WORD),
            pc.match_substring_regex(words, self._added_token),
        )
        joined = SEPARATOR.join(
            [*words.filter(is_ordinary).to_numpy(zero_copy_only=False), ""]
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        separator_indices = np.flatnonzero(ids == self._merger.max_token_value)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        ordinary_ids = pa.LargeListArray.from_arrays(
            offsets, np.delete(ids, separator_indices)
        )
        fallback_ids = self._one_by_one(words.filter(pc.invert(is_ordinary)))
        mask = is_ordinary.to_numpy(zero_copy_only=False)
        indices = (
            np.where(mask, mask.cumsum(), len(ordinary_ids) + (~mask).cumsum()) - 1
        )
        return pa.concat_arrays([ordinary_ids, fallback_ids]).take(indices)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._tokenize(text.as_py()) for text in texts], TOKEN_IDS_TYPE
        )

    def _tokenize(self, text: str) -> list[int]:
        # Build the tokenizer lazily, since it holds a second copy of the vocabulary.
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces after a known non-whitespace character.

    Only printable ASCII and two-byte characters from U+00C0 up count as known non-whitespace.
    """
    prev_byte = content[1:-1]
    second_prev_byte = content[:-2]
    ends_word = (prev_byte > 0x20) & (prev_byte < 0x7F) | (second_prev_byte >= 0xC3) & (
        second_prev_byte < 0xE0
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = (content[2:] == 0x20) & ends_word
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
