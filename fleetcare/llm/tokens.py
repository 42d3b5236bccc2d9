"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np

#: How the vocabulary splits a text before it merges byte pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that the vocabulary has besides its ranks.
SPECIAL = {"<|endoftext|>": 50256}


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary, as ranks, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode(path: str, text: str | None) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers; none for NULL.

    `path` is a file of ranks. They give the ids that the `tokenizers` library
    gives for the same vocabulary, about three times as fast. The name of a
    special token inside a text becomes that token, as it does there.

    A text with very many blanks in a row is more than the fast encoder can split, and
    goes to `tokenizers`, which reads the `.json` file of the same name.
    """
    if not text:
        return b""
    try:
        ids = _encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        ids = np.array(_tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4", copy=False).tobytes()
