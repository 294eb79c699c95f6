"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
MOST_KNOWN = 400_000
#: A blank within or at the end of a run of white space, where a text can't be cut.
_RUN = re.compile(r"\s (?:\s|$)")


class _Known(dict):
    """Ids, as little-endian 32-bit bytes, of words already met; emptied when it grows too large."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word):
        if len(self) >= MOST_KNOWN:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids


class Encoder:
    """Encode whole texts, looking up words that it has met before.

    ``ranks`` is the content of a rank file: base64 token and id on each line.
    Tokens never reach over a blank between two words, so each word's ids can
    be kept. A text with longer runs of white space is encoded in one go.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self._known = _Known(self._whole)

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if END_OF_TEXT in text or _RUN.search(text):
            return self._whole(text)
        first, *others = text.split(" ")
        return self._whole(first) + b"".join(map(self._known.__getitem__, others))
