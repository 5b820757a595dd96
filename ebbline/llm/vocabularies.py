"""Tokenizer file lookup and byte-level BPE pre-tokenization."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

from tokenizers import Regex, pre_tokenizers

from ebbline.errors import MissingInputError, SetupError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise SetupError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(folder, name)


def read_tokenizer_file(path: str) -> str:
    """Read a tokenizer file on the driver; executors receive its content by broadcast."""
    if not Path(path).is_file():
        raise MissingInputError(f"Tokenizer file not found: {path}")
    return Path(path).read_text(encoding="utf-8")


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits a text into matches of `SPLIT_PATTERN`.

    It uses the regex engine of the tokenizers library. Python's engine follows a different Unicode
    version and would split recently added letters differently.
    """
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

    def pretokenize(text: str) -> list[str]:
        if _LATIN_WORD.fullmatch(text):
            return [text]
        return [piece for piece, _ in splitter.pre_tokenize_str(text)]

    return pretokenize
