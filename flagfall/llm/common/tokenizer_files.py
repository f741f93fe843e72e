"""Utilities for tokenizer files in the JSON format of the ``tokenizers`` library."""

import os
import string
from pathlib import Path

from flagfall.llm.common.word_cache import WORD_END_MARKS

# Split patterns that are known never to match beyond the end of a word.
_WORD_SPLIT_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass that folder"
        )
    return str(Path(folder, name))


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer is guaranteed to produce the same ids when a text is split at word ends."""
    delimiters = set(string.whitespace + WORD_END_MARKS)
    if any(
        token["rstrip"] or token["single_word"] or delimiters & set(token["content"])
        for token in config["added_tokens"]
    ):
        return False
    if config["model"].get("dropout"):
        return False
    normalizers = _component_steps(config["normalizer"], "normalizers")
    if not all(
        step["type"] in ("NFC", "NFD", "Lowercase") or step == _COLLAPSE_SPACES
        for step in normalizers
    ):
        return False
    match _component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return True
        case [{"type": "Whitespace"}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"},
        ]:
            return pattern in _WORD_SPLIT_PATTERNS
    return False


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
