"""Load a byte-level BPE vocabulary and its pre-tokenization rules from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Split pattern used by the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Tokens encode each byte as one character: printable Latin-1 bytes as themselves, the rest in order from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
CHAR_TO_BYTE = {
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    ): byte
    for byte in range(256)
}

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables and config for encoding and decoding, comparable in size to the tokenizer file.

    ``merges`` has one row of (left, right, merged) ids per rank. ``byte_ids`` maps each byte to its id inside a piece,
    and ``last_byte_ids`` to its id at the end of one. ``rules`` is the tokenizer config without vocabulary and merges.
    """

    tokens: pa.Array
    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    rules: dict

    @property
    def decodes_to_bytes(self) -> bool:
        """Whether decoding restores the bytes. If no decoder is configured, tokens are joined with spaces instead."""
        return self.rules["decoder"] is not None

    def splitter(self) -> Callable[[str], list[str | int]]:
        """Return a function that pre-tokenizes a text into pieces, replacing special tokens with their ids."""
        normalizers = [
            _build_normalizer(step)
            for step in _get_config_steps(self.rules["normalizer"], "normalizers")
        ]
        pattern = _build_pretokenizer_pattern(
            _get_config_steps(self.rules["pre_tokenizer"], "pretokenizers")
        )
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        hf_tokenizer = Tokenizer.from_str(json.dumps(self.rules))

        def pretokenize(text: str) -> list[str]:
            if _depends_on_unicode_version(text):
                text = (
                    hf_tokenizer.normalizer.normalize_str(text)
                    if hf_tokenizer.normalizer
                    else text
                )
                return [
                    token_bytes(piece).decode()
                    for piece, _ in hf_tokenizer.pre_tokenizer.pre_tokenize_str(text)
                ]
            for normalize in normalizers:
                text = normalize(text)
            return pattern.findall(text)

        def split(text: str) -> list[str | int]:
            first, *rest = special_pattern.split(text)
            pieces: list[str | int] = pretokenize(first)
            for token, segment in zip(rest[::2], rest[1::2]):
                pieces += [self.special_ids[token], *pretokenize(segment)]
            return pieces

        return split


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a vocabulary in the ``tokenizers`` format, ignoring its truncation, padding and post-processor settings.

    Raises ``ValueError`` for any other unsupported option that would affect the token ids.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if (
        unsupported
        or model["type"] != "BPE"
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            f"{path} is no plain byte-level BPE vocabulary: {unsupported or 'its model or decoder differs'}"
        )

    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | special_ids).items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        np.int32,
    ).reshape(-1, 3)

    merge_rank_by_id = np.full(max(id_to_token) + 1, -1)
    merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
    if (merge_rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise ValueError(f"{path} has a merge that uses the result of a later one")

    vocabulary = Vocabulary(
        tokens=pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        ),
        merges=merges,
        byte_ids=np.array([token_to_id[char] for char in CHAR_TO_BYTE], np.int32),
        last_byte_ids=np.array(
            [token_to_id[char + suffix] for char in CHAR_TO_BYTE], np.int32
        ),
        special_ids=special_ids,
        rules=config
        | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}},
    )
    vocabulary.splitter()
    return vocabulary


def token_bytes(token: str) -> bytes:
    """Convert a token to its raw bytes. Special tokens outside the byte-level alphabet are encoded as UTF-8."""
    try:
        return bytes(map(CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


def _depends_on_unicode_version(text: str) -> bool:
    """Check for letters and marks added after Unicode 3.2, whose category, case and ordering vary between libraries.

    The rare texts that contain one fall back to ``tokenizers``, whose Unicode tables are authoritative for this format.
    """
    return not text.isascii() and any(
        unicodedata.ucd_3_2_0.category(char) == "Cn"
        and unicodedata.category(char) != "So"
        for char in set(text)
    )


def _get_config_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so a word-final sigma does not take its final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _build_pretokenizer_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
