"""BPE encoding and decoding of whole texts, sharing work between words with a common prefix.

The distinct new words of a batch form a trie. Byte-pair encoding is closed under
prefixes: cutting the last token off a word's encoding leaves the encoding of the rest.
So each trie node needs one state only, the last token of its prefix, and a depth-first
walk finds it from the states of its ancestors: it is the one token that ends there and
forms a stable pair with the state where it begins. Prefixes shared by many words are
encoded once; a word's tokens are read back along its chain of states.

Works with vocabularies whose words end in a marker (``</w>``) and that have no decoder,
where the decoded text is the tokens joined by blanks. Defined cases: a null or empty text
has no tokens and decodes to an empty string; the strings of special tokens inside a text
become those tokens, as in the tokenizers library.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.arrow_groups import text_slices

CACHE_WORDS = 400_000  # words, or chunks, after which a worker starts a cache anew; the chunks before these stay until the next time
CACHE_LENGTH = 60  # characters of the longest word or chunk that is kept
SLICE_BYTES = 8 << 20  # of text encoded at once
_PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class PrefixTrieEncoder:
    """Encodes sets of words of one vocabulary through a shared trie."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.merges = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        # Token -> rank and pair of the merge that forms it first.
        self.built = {a + b: (rank, a, b) for (a, b), rank in reversed(self.merges.items())}
        # Every ending of a token, to stop the search for a last token early.
        self.endings = {token[at:] for token in self.built for at in range(len(token))}
        self._stable: dict[tuple[str, str], bool] = {}

    def stable(self, left: str, right: str) -> bool:
        """Whether encoding ``left + right`` gives back exactly these two tokens."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) > 500_000:
                self._stable.clear()
            known = self._stable[left, right] = self._boundary_holds(left, right)
        return known

    def _boundary_holds(self, left: str, right: str) -> bool:
        # Undo merges from the latest on, on the side that was built last, and look whether the
        # symbols at the boundary would have merged before that.
        built = self.built
        limit = len(self.merges)
        while True:
            if self.merges.get((left, right), limit) < limit:
                return False
            made_left, made_right = built.get(left), built.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                limit, left = made_left[0], made_left[2]
            else:
                # Of equal pairs the leftmost merges first, so one at the boundary precedes this one.
                limit, right = made_right[0] + 1, made_right[1]

    def encode(self, words) -> dict[str, list[str]]:
        """Tokens of each word; a word's last symbol carries the end marker.

        In sorted order the words are the trie's leaves, depth first: what a word shares with the
        one before it is the path the walk stays on, and only the states of that path are kept.
        """
        built, endings, known, end = self.built, self.endings, self._stable, self.end
        states: list[tuple[str, int]] = []  # per node of the path: last token, and where it starts
        encoded, before = {}, ""
        for word in sorted(words):
            last = len(word) - 1
            at, shared = 0, min(len(states), last)
            while at < shared and word[at] == before[at]:
                at += 1
            del states[at:]
            before = word
            while True:
                marker = end if at == last else ""
                start, token = at, word[at] + marker
                while True:
                    if token in built or start == at:
                        if start == 0:
                            break
                        pair = (states[start - 1][0], token)
                        if known[pair] if pair in known else self.stable(*pair):
                            break
                    start -= 1
                    token = word[start : at + 1] + marker
                    if start < 0 or token not in endings:
                        raise ValueError(f"no encoding of {word!r}")
                if at == last:
                    break
                states.append((token, start))
                at += 1
            tokens = [token]
            while start:
                token, start = states[start - 1]
                tokens.append(token)
            encoded[word] = tokens[::-1]
        return encoded


class TextCodec:
    """Whole texts to ids and back, with bounded caches of words and of space-separated chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.trie = PrefixTrieEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Word or chunk -> its ids and its decoded tokens, each followed by a blank.
        self.words: dict[str, tuple[str, str]] = {}
        self.recent: dict[str, tuple[str, str]] = {}
        self.older: dict[str, tuple[str, str]] = {}

    def _words(self, chunk: str) -> list[str]:
        """The words of a chunk in the vocabulary's alphabet, special tokens as themselves."""
        if self._special and "<|" in chunk:
            parts = self._special.split(chunk)
            return [w for p in parts for w in ([p] if p in self.special else self._words_of(p))]
        return self._words_of(chunk)

    def _words_of(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return _PLAIN.findall(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _learn(self, chunks: list[str]) -> list[tuple[str, str]]:
        known, ids = self.words, self.trie.ids
        if len(known) > CACHE_WORDS:
            known.clear()
        known.update((w, (f"{i} ", f"{w} ")) for w, i in self.special.items())
        found = [self._words(chunk) for chunk in chunks]
        new = set().union(*found) - known.keys()
        for word, tokens in self.trie.encode(new).items():
            known[word] = "".join([f"{ids[t]} " for t in tokens]), " ".join(tokens) + " "
        entries = [
            known[words[0]] if len(words) == 1 else ("".join([known[w][0] for w in words]), "".join([known[w][1] for w in words]))
            for words in found
        ]
        for word in new:
            if len(word) > CACHE_LENGTH:
                del known[word]
        return entries

    def _encode_chunks(self, chunks: list[str]) -> list[tuple[str, str]]:
        if len(self.recent) > CACHE_WORDS:
            self.older, self.recent = self.recent, {}
        entries = [self.recent.get(chunk) or self.older.get(chunk) for chunk in chunks]
        new = [at for at, entry in enumerate(entries) if entry is None]
        gc.disable()  # learning makes many small objects and no cycles
        for at, entry in zip(new, self._learn([chunks[at] for at in new])):
            entries[at] = entry
        gc.enable()
        self.recent.update((chunk, entry) for chunk, entry in zip(chunks, entries) if len(chunk) <= CACHE_LENGTH)
        return entries

    def encode_batch(self, texts: pa.Array):
        """Per text: its ids as decimal numbers joined by blanks, and its decoded text, both as UTF-8."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        chunks = split.flatten().dictionary_encode()
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        # Each distinct chunk is looked up once; taken in the order of the texts, its results lie end to end.
        known = self._encode_chunks(chunks.dictionary.to_pylist())
        written = []
        for part in range(2):
            joined = pa.array([entry[part] for entry in known], pa.large_string()).take(chunks.indices)
            _, offsets, data = joined.buffers()
            bounds = np.frombuffer(offsets, np.int64)[joined.offset :][ends].tolist()
            written.append([data[start : max(start, end - 1)].to_pybytes() for start, end in zip(bounds, bounds[1:])])
        return zip(*written)


@functools.lru_cache(maxsize=1)
def _codec(path: str, changed: int) -> TextCodec:
    return TextCodec(path)


def shared_codec(path: str) -> TextCodec:
    """The codec of a vocabulary file, kept with its caches for all tasks that a worker process runs."""
    return _codec(path, os.stat(path).st_mtime_ns)


def encode_and_digest(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id",
                      text_column: str = "text", batch_texts: int = 50_000) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of its decoded form.

    ``tokenizer_path`` must be readable on every executor.
    """
    schema = documents.select(F.col(id_column)).schema

    def encode(batches):
        codec = shared_codec(tokenizer_path)
        for batch in text_slices(batches, 1, SLICE_BYTES, batch_texts):
            counts, ids_digests, text_digests = [], [], []
            for ids, text in codec.encode_batch(batch.column(1)):
                counts.append(ids.count(b" ") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    out = f"`{id_column}` {schema[0].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(encode, out)


def encode(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)``: the token ids of each text."""

    def encoded(batches):
        codec = shared_codec(tokenizer_path)
        for batch in text_slices(batches, 1, SLICE_BYTES):
            ids = [list(map(int, ids.split())) for ids, _ in codec.encode_batch(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=[id_column, "ids"])

    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(encoded, f"`{id_column}` {id_type}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, text)``: the text of each row's ids, as the vocabulary writes it. Null ids give an empty text."""
    tokens: list[list[str]] = []

    def decoded(batches):
        if not tokens:
            tokenizer = Tokenizer.from_file(tokenizer_path)
            tokens.append([tokenizer.id_to_token(at) for at in range(tokenizer.get_vocab_size())])
        for batch in batches:
            texts = [" ".join(map(tokens[0].__getitem__, ids or ())) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_column, "text"])

    id_type = encoded.select(id_column).schema[0].dataType.simpleString()
    return encoded.select(F.col(id_column), F.col(ids_column)).mapInArrow(decoded, f"`{id_column}` {id_type}, text string")
