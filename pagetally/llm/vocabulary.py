"""Byte-level BPE vocabulary files, and how such a tokenizer cuts a text before merging."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex

#: The published split pattern of the byte-level BPE vocabularies.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class TouchesSpace(Exception):
    """A word with white space at its edge, which its neighbours' white space may join."""


def own_word(word: str) -> str:
    """The word with the space before it, if it can be tokenized without its neighbours.

    Between two words, a single space always starts a new piece.  More white space
    than that makes pieces of its own, which depend on what follows.
    """
    if not word or word[0].isspace() or word[-1].isspace():
        raise TouchesSpace
    return f" {word}"


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """The file of this name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, which jobs send to their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def parsed(vocabulary: str) -> dict:
    return json.loads(vocabulary)


def special_strings(vocabulary: str) -> dict[str, int]:
    """Strings that stand for one token each wherever a text holds them, with their ids."""
    return {x["content"]: x["id"] for x in parsed(vocabulary)["added_tokens"]}


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The letter by which vocabulary files write each byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]
