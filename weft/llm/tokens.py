"""The byte-level BPE vocabulary that token-based operations share."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary's texts are cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, by default of ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.

    The driver reads it once; it travels to the workers inside the task, so
    they need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file; a worker builds it once."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
