"""Public tokenizer files as encoders of whole texts, with the bytes behind each id.

A ``.json`` file is read by the tokenizers library and a ``.model`` file by sentencepiece. A byte-level BPE
without a normalizer is encoded by tiktoken, which gives the same ids about five times as fast.
"""

from __future__ import annotations

import hashlib
import json
import re
from importlib.metadata import version

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 100_000  # tiktoken's splitter fails on white space some times as long
_LONG_BLANK = re.compile(r"\s{%d}" % LONG_BLANK)


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(rest)}


class JsonVocabulary:
    """A file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._with_special, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self._with_special, self._plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._plain.encode_special_tokens = True
        ids = spec["model"]["vocab"]
        self._fast = None
        self.tokens: list[bytes] | None = None
        if self._is_byte_level(spec):
            characters = _byte_characters()
            ranks = {bytes(map(characters.__getitem__, token)): at for token, at in ids.items() if token not in self.special}
            self._fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
            by_id = {at: token for token, at in ranks.items()} | {at: token.encode() for token, at in self.special.items()}
            self.tokens = [by_id.get(at, b"") for at in range(max(by_id) + 1)]

    @staticmethod
    def _is_byte_level(spec: dict) -> bool:
        split = spec["pre_tokenizer"] or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if spec["normalizer"] is not None or spec["model"]["type"] != "BPE" or {**split, **plain} != split:
            return False
        # tiktoken merges in the order of ids, so merges must be listed in that order.
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        made = [spec["model"]["vocab"][left + right] for left, right in pairs]
        return all(a < b for a, b in zip(made, made[1:]))

    def encode(self, text: str, special: bool) -> list[int]:
        if self._fast is None or (len(text) >= LONG_BLANK and _LONG_BLANK.search(text)):
            return (self._with_special if special else self._plain).encode(text, add_special_tokens=False).ids
        if special and any(token in text for token in self.special):
            return self._fast.encode(text, allowed_special="all")
        return self._fast.encode_ordinary(text)

    def encode_all(self, texts: list[str], special: bool = True) -> list[list[int]]:
        """Ids of each text. With ``special`` the strings of special tokens become those tokens, else plain text."""
        return [self.encode(text, special) for text in texts]


class PieceVocabulary:
    """A sentencepiece model. It never takes strings in a text for control tokens."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(at) for at in range(self.model.get_piece_size())]

    def _bytes(self, at: int) -> bytes:
        piece = self.model.id_to_piece(at)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(at) else piece.replace("▁", " ").encode()

    def encode_all(self, texts: list[str], special: bool = True) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def load(path: str) -> JsonVocabulary | PieceVocabulary:
    return PieceVocabulary(path) if path.endswith(".model") else JsonVocabulary(path)


def fingerprint(path: str) -> str:
    """Changes with the file and with the version of the library that reads it."""
    with open(path, "rb") as file:
        digest = hashlib.sha256(file.read())
    for library in ["sentencepiece"] if path.endswith(".model") else ["tokenizers", "tiktoken"]:
        digest.update(f" {library} {version(library)}".encode())
    return digest.hexdigest()
