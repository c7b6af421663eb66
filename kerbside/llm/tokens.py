"""Encode text as token ids using a pretrained tokenizer file."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN_LENGTH = 1000
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_LONG_RUN_LENGTH}}}|\s{{{_LONG_RUN_LENGTH}}}")


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and the EOS id appended to every document.

    The definition is serialized with the tasks, so the file is only needed on the driver.
    """

    definition: str
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with no truncation or padding that treats special tokens as text."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits, otherwise uint32."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as little-endian uint32 ids and appends the EOS id.

        Standard byte-level BPE uses ``tiktoken``, which produces the same ids five times as fast
        but is slow on very long runs of whitespace or non-whitespace. Such texts, and all other
        tokenizer types, fall back to ``tokenizers``.
        """
        fast_encoding, fallback_tokenizer = (
            _build_tiktoken_encoding(json.loads(self.definition)),
            None,
        )

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fast_encoding and not _has_long_run(text):
                ids = fast_encoding.encode_ordinary(text)
            else:
                fallback_tokenizer = fallback_tokenizer or self.tokenizer()
                ids = fallback_tokenizer.encode(text, add_special_tokens=False).ids
            ids.append(self.end_id)
            return np.array(ids, "<u4")

        return encode


def _has_long_run(text: str) -> bool:
    return any(
        _LONG_RUN_PATTERN.match(text, start)
        for start in range(0, len(text), _LONG_RUN_LENGTH)
    )


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a standard byte-level BPE with ids in merge order to tiktoken, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition["normalizer"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_standard_bpe:
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
    }
    byte_tokens = [*map(chr, _PRINTABLE_BYTES), *map(chr, codepoint_to_byte)]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= set(byte_tokens) or any(
        vocab[a] >= vocab[b] for a, b in zip(merged_tokens, merged_tokens[1:])
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }
    return tiktoken.Encoding(
        "byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
