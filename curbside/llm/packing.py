"""Packing of tokenized documents into sequences of a fixed length with little padding.

Documents are cut into full sequences and one remainder each. How the remainders combine is a
cutting-stock problem over the histogram of their lengths in steps of a few tokens, whose size does
not depend on the corpus: a linear program over patterns (sets of lengths that fit one sequence), where a knapsack
dynamic program prices new patterns until none helps (Gilmore and Gomory, 1961). The rounded
patterns, their gaps filled with short pieces of exact length, are laid out as ranges of ranks per length, and every piece finds its place from its
length and its rank among the pieces of that length.

Documents that fit a sequence are never cut, so texts of one length leave what their multiples leave: of 300
tokens each, three fill a sequence of 1,024.

Defined cases: a null or empty text is its end token alone; repeated rows are packed once each;
no text, no sequences.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import config
from curbside.llm import vocabularies

SEQUENCE = 1024
SHORT = 64  # pieces of up to so many tokens fill what the patterns of longer ones leave
STEP = 8  # longer ones count in whole steps of so many tokens; divides the length of a sequence
RANK_BLOCK = 50_000  # pieces of one length class that are ranked together


def cut_documents(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text",
                  length: int = SEQUENCE) -> DataFrame:
    """One row per piece: ``(id, start, length, ids, doc_tokens)``. Each document ends with token 0."""
    loaded = []
    id_type = documents.select(id_column).schema[0].dataType.simpleString()

    def cut(batches):
        if not loaded:
            loaded.append(vocabularies.load(tokenizer_path))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                take, starts, lengths, pieces, totals = [], [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ids = array("I", loaded[0].encode(text or "", special=True)).tobytes() + b"\0\0\0\0"
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start : start + 4 * length]
                        take.append(row)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        pieces.append(piece)
                        totals.append(len(ids) // 4)
                ends = np.cumsum([0, *lengths], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), dtype="<i4")))
                starts, lengths, totals = (pa.array(c, pa.int64()) for c in (starts, lengths, totals))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(take, pa.int64())), starts, lengths, ids, totals],
                    names=[id_column, "start", "length", "ids", "doc_tokens"],
                )

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(
        cut, f"`{id_column}` {id_type}, start bigint, length bigint, ids array<int>, doc_tokens bigint"
    )


def _price(duals: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern (counts per length) for the given value of each length."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1][:room] + duals[1 : room + 1]
        pick = int(values.argmax())
        if values[pick] > best[room - 1]:
            best[room], choice[room] = values[pick], pick + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(capacity + 1, dtype=np.int64), capacity
    while room > 0:
        if choice[room]:
            counts[choice[room]] += 1
            room -= choice[room]
        else:
            room -= 1
    return float(best[capacity]), counts


def _linear_program(demand: np.ndarray, capacity: int, gap: float, max_columns: int) -> list[tuple[float, np.ndarray]]:
    """Patterns with how often each is used in a near-optimal fractional solution."""
    sizes = np.flatnonzero(demand)
    copies = capacity // sizes
    patterns = np.zeros((len(sizes), capacity + 1), dtype=np.int64)
    patterns[np.arange(len(sizes)), sizes] = copies
    inverse, amounts = np.diag(1.0 / copies), demand[sizes] / copies
    duals = np.zeros(capacity + 1)
    bound = 0.0
    for _ in range(max_columns):
        duals[sizes] = inverse.sum(axis=0)
        value, pattern = _price(np.maximum(duals, 0.0), capacity)
        used = amounts.sum()
        bound = max(bound, used / value)  # no solution needs fewer sequences than this
        if value <= 1 + 1e-9 or used <= bound * (1 + gap):
            break
        direction = inverse @ pattern[sizes]
        ratios = np.where(direction > 1e-9, amounts / np.where(direction > 1e-9, direction, 1.0), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts = np.maximum(amounts - step * direction, 0.0)
        amounts[leaving] = step
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
        patterns[leaving] = pattern
    return list(zip(amounts, patterns))


def plan_patterns(demand: np.ndarray, capacity: int, *, gap: float = 0.0005, max_columns: int = 5000) -> list[tuple[int, np.ndarray]]:
    """``(times, lengths)``: patterns that together hold exactly ``demand[length]`` pieces of each length."""
    left = demand.astype(np.int64).copy()
    plan: list[tuple[int, np.ndarray]] = []
    if not left.any():
        return plan
    for amount, pattern in sorted(_linear_program(left, capacity, gap, max_columns), key=lambda p: -p[0]):
        used = np.flatnonzero(pattern)
        times = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            left -= times * pattern
            plan.append((times, np.repeat(used, pattern[used])[::-1]))
    # What rounding down left over, less than a pattern of each kind: largest pieces first, best fit.
    while left.any():
        room, chosen = capacity, []
        while room > 0 and (fits := np.flatnonzero(left[: room + 1])).size:
            size = int(fits[-1])
            times = min(int(left[size]), room // size)
            chosen += [size] * times
            left[size] -= times
            room -= times * size
        plan.append((1, np.array(chosen)))
    return plan


def _fill(times: int | None, sizes: np.ndarray, left: np.ndarray, capacity: int):
    """Patterns for ``times`` sequences that hold ``sizes`` and, in what room is left, the longest pieces of ``left``.

    Without ``times`` as many as it takes to use up ``left``, which is changed.
    """
    while times is None or times > 0:
        room, chosen = capacity - int(sizes.sum()), np.zeros(len(left), dtype=np.int64)
        while (fits := np.flatnonzero((left > chosen)[: room + 1])).size:
            size = int(fits[-1])
            chosen[size] += min(int(left[size] - chosen[size]), room // size)
            room -= int(chosen[size]) * size
        used = np.flatnonzero(chosen)
        if not used.size:
            if times:
                yield times, sizes
            return
        repeats = int((left[used] // chosen[used]).min())
        repeats = repeats if times is None else min(repeats, times)
        left -= repeats * chosen
        times = None if times is None else times - repeats
        yield repeats, np.concatenate([sizes, np.repeat(used, chosen[used])[::-1]])


def plan_sequences(demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """``(times, lengths)`` in tokens for pieces whose lengths are multiples of ``STEP`` or at most ``SHORT``."""
    left, steps = demand.copy(), demand[::STEP].copy()
    left[SHORT + 1 :] = 0
    steps[: SHORT // STEP + 1] = 0
    patterns = [(times, sizes * STEP) for times, sizes in plan_patterns(steps, capacity // STEP)]
    plan = [filled for times, sizes in patterns for filled in _fill(times, sizes, left, capacity)]
    return plan + list(_fill(None, np.zeros(0, dtype=np.int64), left, capacity))


def _layout(plan: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Rows ``(class, first rank, first sequence, slot)`` sorted by class and rank."""
    rank, sequence, rows = {}, 0, []
    for times, sizes in plan:
        for slot, size in enumerate(map(int, sizes)):
            rows.append((size, rank.get(size, 0), sequence, slot))
            rank[size] = rank.get(size, 0) + times
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, *, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Places are found from the lengths alone and joined back, so the other columns are shuffled once at most.
    """
    config.ensure_checkpoint_dir(pieces.sparkSession)
    whole = pieces.withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    names = ["piece", "length"]
    size = F.when(F.col("length") <= SHORT, F.col("length")).otherwise(F.ceil(F.col("length") / STEP) * STEP)
    pieces = whole.select(*names, size.alias("size"))
    demand = np.zeros(length + 1, dtype=np.int64)
    for row in pieces.groupBy("size").count().collect():  # one row per class at most
        demand[row["size"]] = row["count"]
    layout = _layout(plan_sequences(demand, length))
    # Ranks within a class: a running number inside hash blocks of bounded size, plus what the blocks before hold.
    blocks = int(demand.max()) // RANK_BLOCK + 1
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)))
    before = blocked.groupBy("size", "block").count().select(
        "size", "block",
        (F.sum("count").over(Window.partitionBy("size").orderBy("block")) - F.col("count")).alias("before"),
    )
    ranked = blocked.withColumn(
        "rank", F.row_number().over(Window.partitionBy("size", "block").orderBy("piece"))
    ).join(before, ["size", "block"]).select(*names, "size", (F.col("rank") + F.col("before") - 1).alias("rank"))
    keys = layout[:, 0] << 48 | layout[:, 1]

    def place(batches):
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            at = np.searchsorted(keys, size << 48 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(layout[at, 2] + rank - layout[at, 1]), pa.array(layout[at, 3])],
                names=[*names, "sequence_id", "slot"],
            )

    placed = ranked.mapInArrow(place, "piece bigint, length bigint, sequence_id bigint, slot bigint")
    inside = Window.partitionBy("sequence_id").orderBy("slot")  # a sequence holds few pieces
    places = placed.select("piece", "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))
    return whole.join(places, "piece").drop("piece")


def pack_documents(documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text",
                   length: int = SEQUENCE) -> DataFrame:
    """Tokenize, cut and pack: one row per piece with its token ids and its place."""
    return pack(cut_documents(documents, tokenizer_path, id_column=id_column, text_column=text_column, length=length), length=length)
