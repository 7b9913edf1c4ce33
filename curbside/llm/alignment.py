"""Which tokens of two vocabularies stand for the same text, counted over a whole corpus.

Both tokenizations of a text cut it at byte offsets. Between two offsets that they share lies a group, and every
first token of a group is linked with every second one. A pair's count is the number of documents that link it;
a link is *best* when no other pair of its first id has a higher count.

The counts are made outside memory, in steps that each hold a bounded share:

1. Blocks of documents become sorted runs of ``(first id, second id, document)``, split by first id into
   radix partitions and stored compressed. A run names each pair once, so a pair that most documents have
   weighs no more than any other.
2. The runs of a partition are merged through a heap, at most some ``FAN_IN`` at a time, until one is left. It is
   ordered by first id, so the highest count of an id is known as soon as its pairs end.
3. The totals stream past the runs of their partition, and each block gets the counts of its pairs back to add
   them up per document.

Defined cases: a text that is null, empty, or not the same bytes again in both vocabularies (one that the second
normalises, say) has no tokens and adds to no count; repeated rows count as documents of their own, as do rows
without an id; no rows, no result. A group needs memory for its distinct pairs only.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside import config
from curbside.llm import vocabularies
from curbside.llm.arrow_groups import text_slices

BLOCK_BYTES = 3 << 20  # text whose links are sorted together
FAN_IN = 500  # runs merged at a time
WIDE_GROUP = 4096  # links above which a group's pairs are counted instead of listed
_PAIR_BITS, _DOC_BITS = 24, 16  # of a second id, and of a document's place in its block

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = (
    "block bigint, documents struct<id: array<{id}>, " + ", ".join(f"{c}: array<bigint>" for c in _COUNTS)
    + ", groups: array<string>>, runs array<struct<part: int, pairs: binary>>, links binary"
)
_RUN = "part int, block bigint, pairs binary"


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate([np.asarray(c, dtype="<i8") for c in columns]).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes, columns: int = 2) -> np.ndarray:
    """The columns of ``_pack``; bytes of equal weight lie together, which compresses sorted numbers well."""
    raw = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T
    return np.ascontiguousarray(raw).view("<i8").reshape(columns, -1)


def _add_up(keys: np.ndarray, amounts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, each with how often it comes or with the sum of its ``amounts``."""
    if amounts is None:
        keys = np.sort(keys)
    else:
        order = keys.argsort(kind="stable")
        keys, amounts = keys[order], amounts[order]
    starts = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    if amounts is None:
        return keys[starts], np.diff(starts, append=len(keys))
    return keys[starts], np.add.reduceat(amounts, starts) if len(starts) else amounts


class Aligner:
    """Aligns blocks of texts under two vocabularies."""

    def __init__(self, first_path: str, second_path: str):
        self.sides = [vocabularies.load(first_path), vocabularies.load(second_path)]
        if any(side.tokens is None for side in self.sides):
            raise ValueError("both tokenizers must keep the bytes of a text")
        self.lengths = [np.array([len(token) for token in side.tokens]) for side in self.sides]
        # Ids as text with what follows them in a list of groups: a comma, or the end of a side.
        self.texts = np.array([
            f"{at}{end}" for side, last in zip(self.sides, "|;") for end in (",", last) for at in range(len(side.tokens))
        ], dtype=object)

    def _tokenize(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a blank and each text on both sides, none where they do not give back its bytes."""
        texts = [text or "" for text in texts]
        first = self.sides[0].encode_all([f" {text}" for text in texts], special=False)
        second = self.sides[1].encode_all(texts, special=False)
        for at, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or any(
                b"".join(map(side.tokens.__getitem__, ids[at])) != whole for side, ids in zip(self.sides, (first, second))
            ):
                first[at], second[at] = [], []
        return first, second

    def align(self, texts: list[str | None]):
        """Per text its counts and its groups, and ``(first id, second id, text) -> links`` over all of them."""
        tokens = self._tokenize(texts)
        sizes = [np.array([len(ids) for ids in side], dtype=np.int64) for side in tokens]
        ids = [np.fromiter((i for some in side for i in some), np.int64, int(n.sum())) for side, n in zip(tokens, sizes)]
        ends = [np.cumsum(lengths[some]) for lengths, some in zip(self.lengths, ids)]
        closes = [np.isin(one, other, assume_unique=True, kind="sort") if len(one) else np.zeros(0, bool)
                  for one, other in (ends, ends[::-1])]
        last = [np.flatnonzero(c) for c in closes]  # each group's last token
        begin = [np.concatenate([[0], at[:-1] + 1])[: len(at)].astype(np.int64) for at in last]
        count = [at + 1 - start for at, start in zip(last, begin)]
        links = count[0] * count[1]
        text_ends = np.searchsorted(last[0], np.cumsum(sizes[0]))  # groups before the end of each text
        n_groups = np.diff(text_ends, prepend=0)
        summed = np.concatenate([[0], np.cumsum(links)])
        n_links = np.diff(summed[text_ends], prepend=0)
        text_of = np.repeat(np.arange(len(texts)), n_groups)
        groups = self._written(ids, closes, begin, count, text_ends, sizes)
        return (*sizes, n_groups, n_links), groups, self._links(ids, begin, count, links, text_of)

    def _written(self, ids, closes, begin, count, text_ends, sizes) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        places = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        offset = 0
        for side, other in ((0, 1), (1, 0)):
            # Before a token come all groups before its own, and on the second side its group's first side.
            others = begin[other] + (count[other] if side else 0)
            at = np.arange(len(ids[side])) + np.repeat(others, count[side])
            places[at] = offset + ids[side] + closes[side] * len(self.sides[side].tokens)
            offset += 2 * len(self.sides[side].tokens)
        words = self.texts[places].tolist()
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        return ["".join(words[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]

    def _links(self, ids, begin, count, links, text_of) -> tuple[np.ndarray, np.ndarray]:
        def key(first, second, text):
            return (first << _PAIR_BITS | second) << _DOC_BITS | text

        listed = links <= WIDE_GROUP
        widths = np.where(listed, count[1], 0)
        repeats = np.repeat(widths, count[0])  # per first token, the second tokens of its group
        at = np.arange(int(repeats.sum())) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        group = np.repeat(np.arange(len(count[0])), count[0] * widths)
        keys, amounts = _add_up(key(np.repeat(ids[0], repeats), ids[1][begin[1][group] + at], text_of[group]))
        wide = []
        for g in np.flatnonzero(~listed):
            (one, n_one), (two, n_two) = (
                np.unique(some[start[g] : start[g] + n[g]], return_counts=True) for some, start, n in zip(ids, begin, count)
            )
            wide.append((key(one[:, None], two, text_of[g]).ravel(), np.outer(n_one, n_two).ravel()))
        if wide:
            keys, amounts = _add_up(*(np.concatenate(some) for some in zip((keys, amounts), *wide)))
        return keys, amounts


def store_blocks(documents: DataFrame, first_path: str, second_path: str, parts: int, *, id_column: str = "doc_id",
                 text_column: str = "text", digest_groups: bool = False) -> DataFrame:
    """Aligned blocks of documents with their runs, written down and read back."""
    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    schema = _BLOCK.format(id=id_type)
    loaded: list[Aligner] = []

    def aligned(batches):
        if not loaded:
            loaded.append(Aligner(first_path, second_path))
        for number, batch in enumerate(text_slices(batches, 1, BLOCK_BYTES)):
            counts, groups, (keys, amounts) = loaded[0].align(batch.column(1).to_pylist())
            if digest_groups:
                groups = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
            part = (keys >> _PAIR_BITS + _DOC_BITS) % parts
            order = part.argsort(kind="stable")
            part, keys, amounts = part[order], keys[order], amounts[order]
            pairs, text = keys >> _DOC_BITS, keys & (1 << _DOC_BITS) - 1
            starts = np.flatnonzero(np.concatenate([pairs[:1] == pairs[:1], pairs[1:] != pairs[:-1]]))
            in_documents = np.diff(starts, append=len(pairs))
            cuts = np.searchsorted(part[starts], np.arange(parts + 1))
            runs = [
                {"part": p, "pairs": _pack(pairs[starts[a:b]], in_documents[a:b])} for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
            ]
            described = {"id": batch.column(0).to_pylist(), **dict(zip(_COUNTS, counts)), "groups": groups}
            block = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([described], arrow[1].type), pa.array([runs], arrow[2].type),
                pa.array([_pack(text, amounts)], pa.binary()),
            ], schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    folder = f"{config.new_run_dir(documents.sparkSession, 'alignment')}/blocks"
    documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(aligned, schema).write.parquet(folder)
    return documents.sparkSession.read.schema(schema).parquet(folder)


def _merged(runs: list[bytes]) -> bytes:
    """One run with the pairs of all ``runs``, their numbers of documents added up."""
    def entries(run: bytes):
        return zip(*_unpack(run).tolist())

    pairs, counts = [], []
    for pair, found in groupby(heapq.merge(*map(entries, runs)), key=itemgetter(0)):
        pairs.append(pair)
        counts.append(sum(map(itemgetter(1), found)))
    return _pack(np.array(pairs), np.array(counts))


def merge_runs(runs: DataFrame, blocks: int) -> DataFrame:
    """``(part, block, pairs)``: one run per partition, from ``blocks`` of them at most."""
    def merge(group: pa.Table) -> pa.Table:
        return pa.table({
            "part": group.column("part")[:1], "block": group.column("block")[:1], "pairs": pa.array([_merged(group.column("pairs").to_pylist())], pa.binary()),
        })

    while True:
        groups = max(1, -(-blocks // FAN_IN))
        runs = runs.groupBy("part", F.pmod(F.xxhash64("block"), F.lit(groups)).alias("some")).applyInArrow(merge, _RUN)
        if groups == 1:
            return runs
        blocks = groups


def pair_counts(totals: DataFrame) -> DataFrame:
    """``(first_id, second_id, documents)`` per linked pair, from merged runs."""
    def listed(batches):
        for batch in batches:
            for run in batch.column("pairs").to_pylist():
                pairs, counts = _unpack(run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs >> _PAIR_BITS), pa.array(pairs & (1 << _PAIR_BITS) - 1), pa.array(counts)],
                    names=["first_id", "second_id", "documents"],
                )

    return totals.mapInArrow(listed, "first_id bigint, second_id bigint, documents bigint")


def _counts_of_runs(runs: DataFrame, totals: DataFrame, parts: int) -> DataFrame:
    """``runs`` with the corpus-wide count of each pair, and whether it is its first id's highest, in place of its number of documents."""
    def look_up(batches):
        pairs = counts = best = None
        for batch in batches:
            found = []
            for block, run in zip(batch.column("block").to_pylist(), batch.column("pairs").to_pylist()):
                if block < 0:
                    pairs, counts = _unpack(run)
                    first = pairs >> _PAIR_BITS
                    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                    best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(first)))
                    found.append(b"")
                else:
                    at = np.searchsorted(pairs, _unpack(run)[0])
                    found.append(_pack(counts[at], best[at]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=batch.schema.names)

    # A partition's totals sort before its runs, which then pass one by one.
    both = totals.withColumn("block", F.lit(-1).cast("bigint")).unionByName(runs)
    return both.repartition(parts, "part").sortWithinPartitions("part", "block").mapInArrow(look_up, _RUN).filter("block >= 0")


def align_tokenizers(documents: DataFrame, first_path: str, second_path: str, *, id_column: str = "doc_id",
                     text_column: str = "text", digest_groups: bool = False) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` per document.

    ``n_best`` of its links are best ones, and ``count_sum`` adds up the counts of all. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest_groups`` the SHA-256 of that text, which needs less room on the way.
    Every executor must reach both files.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = store_blocks(documents, first_path, second_path, parts, id_column=id_column, text_column=text_column, digest_groups=digest_groups)
    runs = blocks.select("block", F.explode("runs").alias("run")).select("run.part", "block", "run.pairs")
    counted = _counts_of_runs(runs, merge_runs(runs, blocks.count()), parts)
    names = [id_column, *_COUNTS, "n_best", "count_sum", "groups"]

    def add_up(block: pa.Table, found: pa.Table) -> pa.Table:
        described = block.column("documents").combine_chunks()
        described = {field.name: described.field(field.name).flatten() for field in described.type}
        n = len(described["id"])
        sums = [np.zeros(n, np.int64), np.zeros(n, np.int64)]
        if found.num_rows:
            in_order = found.sort_by("part").column("pairs").to_pylist()
            counts, best = np.concatenate([_unpack(some) for some in in_order], axis=1)
            runs = sorted(block.column("runs").to_pylist()[0], key=itemgetter("part"))
            repeats = np.concatenate([_unpack(run["pairs"])[1] for run in runs])
            text, amounts = _unpack(block.column("links").to_pylist()[0])
            for total, value in zip(sums, (best, counts)):
                np.add.at(total, text, amounts * np.repeat(value, repeats))
        return pa.table([described["id"], *(described[c] for c in _COUNTS), *map(pa.array, sums), described["groups"]], names=names)

    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, " + ", ".join(f"{c} bigint" for c in names[1:-1]) + ", groups string"
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(add_up, schema)
