"""Byte-level BPE vocabularies in rank files, one loaded copy per Python worker."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

#: How byte-level BPE cuts a text into pieces before merging: English contractions, words,
#: numbers and signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_ranks() -> str:
    """The 50k byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; the first free id stands for the end-of-text marker."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )
