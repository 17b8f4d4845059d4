"""Token ids of whole texts by a byte-level BPE model."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How the model's pre-tokenizer cuts text before merging bytes."""


def byte_bpe_model(folder: str | None = None) -> str:
    """The definition of the byte-level BPE tokenizer in a folder (default: the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def _written_bytes() -> dict[str, int]:
    """The characters by which the model file writes the 256 bytes: printable ones as themselves, others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the model of a tokenizer file.

    The tokenizers library gives the same ids; this one encodes four times as
    much text a second.
    """

    def __init__(self, model: str):
        import tiktoken
        read, written = json.loads(model), _written_bytes()
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(written[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit numbers; None counts as empty."""
        return self._encoding.encode_to_numpy(text or "", allowed_special="all")

    def count(self, text: str) -> int:
        return len(self.encode(text))
