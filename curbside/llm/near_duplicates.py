"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is the set of its distinct five-word shingles. Sets are embedded as minwise tokens, and
several independent trees branch the documents by selected ones (Christiani, Pagh and Sivertsen,
"Scalable and Robust Set Similarity Join", 2018): documents with the same token at a node go down the
same path. Nodes that are small enough are compared exhaustively, first by their tokens and then, where
these agree, in full; larger nodes branch on by further tokens. Of many documents that all resemble each
other, each is compared with the first, and then only with those that this did not link it to.

The number of trees and of branches per level follow from the threshold and the greatest depth: of pairs
at the threshold, fewer than one in a hundred thousand is expected to be missed, however deep the nodes
that hold them are split. Every link is confirmed on the full sets.

Equal sets are one class from the start, so only class members with different texts are ever compared.

Defined cases: words are runs of anything but ASCII white space, with A-Z in lower case; a text with
fewer than five words is one shingle; a null or blank text has no shingles and is linked with nothing;
rows without an id are left out; repeated rows count once.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import config
from curbside.llm.arrow_groups import sorted_groups
from curbside.operators.graph import connected_components

SHINGLE_WORDS = 5
TOKENS = 64  # minwise tokens per document
MOST_TREES = 16  # unless the threshold is low
MISSED = 1e-5  # expected share of pairs at the threshold that are not found
NODE_LIMIT = 4_000  # documents of a node whose tokens are compared exhaustively
GROUP_LIMIT = 200  # documents that are read in full together when all resemble the first
SIDE_LIMIT = 500  # and on either side when documents of different labels meet
MAX_DEPTH = 8  # levels after which a node is compared in pairs of blocks, whatever its size
FILTER_BUCKETS = 1 << 18

_RANDOM = np.random.default_rng(20240607)
_FACTORS = _RANDOM.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, TOKENS, dtype=np.uint64)
_MIX = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for at, factor in enumerate(_MIX):
        mixed += hashes[at : at + count] * factor
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``TOKENS`` hash functions."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        some = shingles[at : at + 4096, None] * _FACTORS + _OFFSETS
        least = np.minimum(least, (some ^ (some >> np.uint64(32))).min(axis=0))
    return least


def _agreements(percent: int) -> np.ndarray:
    """How likely a pair at the threshold agrees in 0, 1, ... ``TOKENS`` tokens."""
    share = percent / 100
    return np.array([math.comb(TOKENS, k) * share**k * (1 - share) ** (TOKENS - k) for k in range(TOKENS + 1)])


def least_agreement(percent: int) -> int:
    """Pairs that agree in fewer tokens are not read in full; that costs half of ``MISSED`` at most."""
    return int(np.searchsorted(np.cumsum(_agreements(percent)), MISSED / 2, side="right"))


def missed_by_trees(percent: int, trees: int, branches: tuple[int, ...]) -> float:
    """The share of pairs at the threshold that no tree keeps together, if every node on their way is large."""
    agree = np.arange(TOKENS + 1) / TOKENS
    kept = np.ones(TOKENS + 1)
    for count in reversed(branches):
        kept = 1 - (1 - agree * kept) ** count
    return float(_agreements(percent) @ (1 - agree * kept) ** trees)


@functools.cache
def plan_trees(percent: int, depth: int) -> tuple[int, tuple[int, ...]]:
    """``(trees, branches per level)`` with the fewest paths per document that miss half of ``MISSED`` at most."""
    for least in range(1, TOKENS // MOST_TREES + 1):  # more of both for low thresholds
        plans = [
            (trees * sum(itertools.accumulate(branches, int.__mul__, initial=1)), trees, branches)
            for branches in itertools.product(range(least, least + 3), repeat=depth)
            for trees in range(least * MOST_TREES // 2, least * MOST_TREES + 1, 4)
        ]
        for _, trees, branches in sorted(plans):
            if missed_by_trees(percent, trees, branches) <= MISSED / 2:
                return trees, branches
    raise ValueError(f"too few tokens to find pairs at {percent} percent")


def _signatures(trees: int):
    """Per document: size and hash of its set, the nodes it enters on the first level, and 16 bits of
    each token. A path starts from whole tokens, so 16 bits are enough to compare and branch further on."""

    def sign(batches):
        for batch in batches:
            sizes, prints, nodes, marks = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                tokens = minwise_tokens(shingles)
                sizes.append(len(shingles))
                prints.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True))
                nodes.append((tokens[:trees] ^ _OFFSETS[:trees]).view(np.int64))
                marks.append((tokens >> np.uint64(16)).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(nodes, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["doc", "n_shingles", "print", "nodes", "marks"],
            )

    return sign


class _Links:
    """Union-find over the rows of one group."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


def _group_key(docs: list[int]) -> int:
    return int.from_bytes(hashlib.blake2b(repr(docs).encode(), digest_size=8).digest(), "big", signed=True)


def _crossings(marks: np.ndarray, labels: np.ndarray, docs: np.ndarray, least_equal: int):
    """Groups in which every likely pair of documents with different labels meets.

    Documents outside the most frequent label meet, some at a time, parts of all that resemble them. The
    parts go by the hash of the ids, so that much the same groups come from every tree, under the same name.
    """
    names, counts = np.unique(labels, return_counts=True)
    main = int(names[counts.argmax()])
    others = np.flatnonzero(labels != main)
    mixed = docs.astype(np.uint64) * _FACTORS[0] >> np.uint64(40)
    sides = [int(n // SIDE_LIMIT) + 1 for n in (len(others), len(docs))]
    for side in range(sides[0] if len(others) else 0):
        some = others[mixed[others] % np.uint64(sides[0]) == side]
        near, meets = np.zeros(len(docs), dtype=bool), []
        for i in some:
            own = (labels != labels[i]) & ((marks == marks[i]).sum(axis=1) >= least_equal)
            near |= own
            meets.append(own.any())
        some = some[np.array(meets, dtype=bool)]
        for part in range(sides[1]):
            met = np.flatnonzero(near & (mixed // np.uint64(sides[0]) % np.uint64(sides[1]) == part))
            if len(met):
                yield [main, *sides, side, part], np.unique(docs[np.concatenate([some, met])]).tolist()


def _likely_groups(least_equal: int):
    """Sets of documents of a node whose tokens agree often enough to be read in full.

    A chain of likely pairs is one set. Of one that is too large, each member only meets the first, and
    the node is named once more with a null document: it comes again, when it is known whom that linked,
    as ``exact``. Then each document meets all that it may still have a link to. Such groups also carry the
    name that they ``share`` with those of other nodes.
    """

    def split(batches):
        for table, starts in sorted_groups(batches, "node"):
            nodes, docs, labels = (table.column(c).to_numpy() for c in ("node", "doc", "label"))
            exact = table.column("exact").to_pylist()
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype="<u2").reshape(-1, TOKENS)
            groups: list[list[int]] = []
            keys: list[int] = []
            shares: list[int] = []
            again: list[int] = []
            for first, last in zip(starts, [*starts[1:], len(docs)]):
                own, label, mine = marks[first:last], labels[first:last], docs[first:last]
                links, linked = _Links(last - first), False
                if exact[first]:
                    for key, rows in _crossings(own, label, mine, least_equal):
                        keys.append(_group_key(rows))
                        shares.append(_group_key(key))
                        groups.append(rows)
                    continue
                for i in range(last - first - 1):
                    near = i + 1 + np.flatnonzero((label[i + 1 :] != label[i]) & ((own[i + 1 :] == own[i]).sum(axis=1) >= least_equal))
                    linked = linked or near.size > 0
                    for j in near.tolist():
                        links.join(i, j)
                if not linked:
                    continue
                chains: dict[int, list[int]] = {}
                for i in range(last - first):
                    chains.setdefault(links.find(i), []).append(int(mine[i]))
                for chain in chains.values():
                    chain = sorted(set(chain))
                    if len(chain) > GROUP_LIMIT:
                        again.append(int(nodes[first]))
                        groups += [[chain[0], *chain[at : at + GROUP_LIMIT]] for at in range(1, len(chain), GROUP_LIMIT)]
                    elif len(chain) > 1:
                        groups.append(chain)
                keys += [_group_key(group) for group in groups[len(keys) :]]
                shares += keys[len(shares) :]
            named, shared = ([key for key, group in zip(some, groups) for _ in group] for some in (keys, shares))
            docs = [doc for group in groups for doc in group] + [None] * len(again)
            yield pa.RecordBatch.from_arrays(
                [pa.array(named + again, pa.int64()), pa.array(docs, pa.int64()), pa.array(shared + again, pa.int64())],
                names=["node", "doc", "share"],
            )

    return split


def _read_together(likely: DataFrame) -> DataFrame:
    """``(node, doc)``: groups of the same share as one, unless that would hold more than two sides."""
    small = likely.select("share", "doc").distinct().groupBy("share").count().filter(F.col("count") <= 2 * SIDE_LIMIT)
    return likely.join(small, "share", "left").select(
        F.when(F.col("count").isNull(), F.col("node")).otherwise(F.col("share")).alias("node"), "doc"
    ).distinct()


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    row = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(shared.sum()), 8192):
        inside = slice(*np.searchsorted(column, [start, start + 8192]))
        matrix = np.zeros((len(sets), 8192), dtype=np.float32)
        matrix[row[inside], column[inside] - start] = 1
        total += (matrix @ matrix.T).astype(np.int64)
    return total


def _confirm(percent: int):
    """Compare the full sets of each group; of documents linked within it, all point to the first."""

    def compare(batches):
        for table, starts in sorted_groups(batches, "node"):
            docs, texts = table.column("doc").to_numpy(), table.column("text")
            u, v = [], []
            for first, last in zip(starts, [*starts[1:], len(docs)]):
                sets = [shingle_set(texts[i].as_py()) for i in range(first, last)]
                links = _Links(last - first)
                sizes = np.array([len(one) for one in sets])
                common = _intersections(sets)
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
                for i, j in zip(*(side.tolist() for side in np.nonzero(np.triu(linked, 1)))):
                    links.join(i, j)
                for i in range(len(sets)):
                    if links.find(i) != i:
                        u.append(int(docs[first + i]))
                        v.append(int(docs[first + links.find(i)]))
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return compare


def _known_labels(links: DataFrame) -> DataFrame:
    """``(doc, label)``: for linked documents, a document that they are known to be connected with.

    Two steps along the links, enough to tell most connected documents apart from others.
    """
    first = links.groupBy(F.col("u").alias("doc")).agg(F.min("v").alias("label"))
    second = first.select(F.col("doc").alias("label"), F.col("label").alias("next"))
    return first.join(second, "label", "left").select("doc", F.coalesce("next", "label").alias("label"))


def _only_near(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc`` is not in ``wanted``, before they are shuffled.

    Works on hashes of the ids: however many there are, at most ``FILTER_BUCKETS`` numbers are broadcast.
    """
    bucket = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BUCKETS)).cast("int")
    buckets = wanted.select(bucket.alias("_bucket")).distinct()
    return rows.join(F.broadcast(buckets), bucket == F.col("_bucket"), "left_semi")


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the component that each ``doc`` is known to be in so far."""
    if labels is None:
        return rows.withColumn("label", F.col("doc"))
    return rows.join(labels, "doc", "left").withColumn("label", F.coalesce("label", "doc"))


def _undecided(rows: DataFrame) -> DataFrame:
    """``rows`` of nodes whose documents are not all known to be connected, with the node's size and first document."""
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.min(F.struct("doc", "label")).alias("first")
    )
    return rows.join(nodes.filter("low < high").select("node", "n", "first"), "node")


def _in_blocks(large: DataFrame) -> DataFrame:
    """``large`` with the number of blocks of each node and the ``own`` one of each document."""
    return large.withColumn("blocks", F.ceil(F.col("n") / max(1, NODE_LIMIT // 2))).withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))


def _blocks_with_first(large: DataFrame) -> DataFrame:
    """Blocks of large nodes, each with the node's first document, to link all that resemble it at once."""
    return _in_blocks(large).select(
        F.xxhash64("node", "own", F.lit("first")).alias("node"), F.explode(F.array(F.struct("doc", "label"), "first")).alias("row")
    ).select("row.doc", "row.label", "node", F.lit(False).alias("exact")).distinct()


def _block_pairs(large: DataFrame) -> DataFrame:
    """Every two blocks of large nodes that are not all connected yet, so that no link is lost."""
    pairs = _in_blocks(large).select("doc", "label", "node", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return _undecided(pairs.select(
        "doc", "label", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), F.lit(True).alias("exact")
    )).select("doc", "label", "node", "exact")


def _sorted_by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "doc")


def near_duplicate_classes(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                           percent: int = 85) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per document.

    Documents are linked when their sets' intersection is at least ``percent`` of their union.
    ``component_id`` is the least id reachable over links; it alone is ``kept`` of its class.
    """
    spark = documents.sparkSession
    config.ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text")).filter(
        F.col("doc").isNotNull()
    )
    trees, branches = plan_trees(percent, MAX_DEPTH)
    signed = texts.mapInArrow(
        _signatures(trees), "doc bigint, n_shingles bigint, print bigint, nodes array<bigint>, marks binary"
    ).checkpoint()
    sets = signed.filter("n_shingles > 0")
    first = sets.groupBy("print", "n_shingles").agg(F.min_by(F.struct("doc", "nodes", "marks"), "doc").alias("first"))
    first = first.select("print", "n_shingles", "first.*").checkpoint()
    marks = first.select("doc", "marks").dropDuplicates(["doc"])
    active = first.select("doc", F.explode("nodes").alias("node"), F.lit(False).alias("exact"))
    labels = links = None
    least_equal = least_agreement(percent)
    for depth in range(MAX_DEPTH + 2):
        nodes = _undecided(_labelled(active, labels)).checkpoint()
        large = nodes.filter(F.col("n") > NODE_LIMIT)
        small = nodes.filter(F.col("n") <= NODE_LIMIT).select("doc", "label", "node", "exact")
        ready = small
        if depth in (0, MAX_DEPTH):
            ready = small.unionByName(_blocks_with_first(large))
        elif depth > MAX_DEPTH:
            ready = small.unionByName(_block_pairs(large))  # what no path could split
        likely = _sorted_by_node(ready.join(marks, "doc")).mapInArrow(_likely_groups(least_equal), "node bigint, doc bigint, share bigint").distinct().checkpoint()
        chosen = _read_together(likely.filter("doc IS NOT NULL")).checkpoint()
        found = _sorted_by_node(chosen.join(_only_near(texts, chosen), "doc")).mapInArrow(_confirm(percent), "u bigint, v bigint")
        links = (found if links is None else links.unionByName(found)).distinct().checkpoint()
        again = small.filter("NOT exact").join(likely.filter("doc IS NULL").select("node"), "node", "left_semi")
        active = again.select("doc", "node", F.lit(True).alias("exact"))
        if depth < MAX_DEPTH:
            # Branch large nodes by further tokens, a different one for each branch.
            pick = lambda salt: F.pmod(F.pmod(F.xxhash64("node"), F.lit(TOKENS)) + salt, F.lit(TOKENS)).cast("int")
            branch = lambda salt: F.xxhash64("node", F.lit(salt), F.substring("marks", 2 * pick(salt) + 1, F.lit(2)))
            paths = F.array(*[branch(salt) for salt in range(branches[depth])])
            active = active.unionByName(
                large.join(marks, "doc").select("doc", F.explode(paths).alias("node"), F.lit(False).alias("exact"))
            )
        elif depth == MAX_DEPTH:
            active = active.unionByName(large.select("doc", "node", "exact"))
        active = active.checkpoint()
        if active.isEmpty():
            break
        labels = _known_labels(links)

    labels = connected_components(links).select(F.col("vertex").alias("doc"), F.col("component").alias("label"))
    root = first.join(labels, "doc", "left").select("print", "n_shingles", F.coalesce("label", "doc").alias("component"))
    return signed.select("doc", "n_shingles", "print").join(root, ["print", "n_shingles"], "left").select(
        F.col("doc").alias(id_column), "n_shingles", F.coalesce("component", "doc").alias("component_id"),
    ).withColumn("kept", F.col(id_column) == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """``documents`` with one document of each class, and of repeated rows one per id and text; rows without an id stay."""
    classes = near_duplicate_classes(documents, id_column=id_column, text_column=text_column, percent=percent)
    later = classes.filter(~F.col("kept")).select(F.col(id_column).alias("_later_copy"))
    kept = documents.join(later, F.col(id_column).cast("long") == F.col("_later_copy"), "left_anti")
    without_id = F.when(F.col(id_column).isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_without_id", without_id).dropDuplicates([id_column, text_column, "_without_id"]).drop("_without_id")
