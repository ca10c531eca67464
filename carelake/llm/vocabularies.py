"""Token ids of texts by public vocabularies, for texts of any length.

Vocabulary files stay outside the library: callers name the folder that holds them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text that holds this has the one id for it there, unless special tokens are plain text.
SPECIAL = {"<|endoftext|>": 50256}
#: The fast encoder cannot split a longer run of white space.
LONGEST_BLANK = 100_000


class ByteVocabulary:
    """The byte-level vocabulary in ``folder``: 50,256 tokens and a special one.

    With ``special_is_text``, the special token's string in a text is plain text. Texts
    are encoded by the faster of two libraries; those with a run of white space
    that it cannot split take the slower one, which gives the same ids.
    """

    def __init__(self, folder: str, special_is_text: bool = False):
        self.folder, self.special_is_text = folder, special_is_text
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {} if special_is_text else SPECIAL
        self.tokens = {id: token for token, id in ranks.items()} | {id: text.encode() for text, id in SPECIAL.items()}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _slow(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        encoder.encode_special_tokens = self.special_is_text
        return encoder

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONGEST_BLANK and max(map(len, re.findall(r"\s+", text)), default=0) > LONGEST_BLANK:
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all")

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [self.tokens.get(id, b"") for id in range(max(self.tokens) + 1)]


class PieceVocabulary:
    """The vocabulary of 32,000 word pieces in ``folder``; it puts a space before a text."""

    def __init__(self, folder: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype=np.uint32)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for: a byte token's own, else the piece in UTF-8."""
        model = self._model
        return [
            bytes([int(model.id_to_piece(id)[3:5], 16)])
            if model.is_byte(id)
            else model.id_to_piece(id).replace("▁", " ").encode()
            for id in range(model.get_piece_size())
        ]
