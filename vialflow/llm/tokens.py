"""Byte-level BPE encoding of whole texts inside Spark tasks."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split rule of byte-level BPE vocabularies: contractions, then runs of
# letters, numbers or other signs with one leading blank, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to the ids that ``tokenizers`` gives for a vocabulary file.

    ``tiktoken`` merges the same vocabulary several times faster, so it does
    the bulk of the work. A text that spells out one of the vocabulary's added
    tokens is encoded by ``tokenizers`` itself, which treats those specially.
    """

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        self.added = [token["content"] for token in spec["added_tokens"]]
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self.added}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={})
        self.exact = Tokenizer.from_str(vocabulary_json)

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added):
            ids = self.exact.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4")
        return np.frombuffer(self.fast.encode_to_numpy(text, disallowed_special=()), dtype="<u4")
