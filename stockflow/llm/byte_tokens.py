"""Public byte-level vocabularies: their split pattern, rank files and a cached encoder."""

from __future__ import annotations

import base64
import os
from functools import cache

import tiktoken

# How the vocabularies cut a text before merging bytes.  SPLIT is the published
# form; FAST_SPLIT cuts every text alike and backtracks less.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FAST_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """Encoder of a rank file without special tokens; one per process."""
    return tiktoken.Encoding(os.path.basename(path), pat_str=FAST_SPLIT, mergeable_ranks=ranks(path), special_tokens={})
