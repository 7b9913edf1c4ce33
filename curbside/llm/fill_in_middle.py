"""Training texts for filling in the middle: each text is cut in three and its parts reordered.

Cuts fall between units (words of letters, and single other characters), never inside a word. The places where
units end form a compressed set in the manner of Roaring bitmaps: containers of 65,536 positions, each held as
an array, a bitmap or runs, whichever is smallest, with the number of boundaries before each. The position of
the n-th boundary is then a search for its container and a selection inside it.

What happens to a document follows from its id and a seed alone, so that a rerun gives the same texts.

Defined cases: a null text is an empty one; an empty text, and one that already contains a marker, stays as it
is; rows without an id are all cut alike; repeated rows give repeated rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.arrow_groups import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
CONTAINER = 1 << 16


class BoundarySet:
    """A set of ascending positions that finds its n-th one."""

    def __init__(self, positions: np.ndarray):
        keys = positions >> 16
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys = keys[starts]
        self.before = np.concatenate([starts, [len(positions)]])  # boundaries before each container
        self.containers = [
            self._container((positions[start:end] & 0xFFFF).astype(np.uint16)) for start, end in zip(self.before, self.before[1:])
        ]

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        """Kind, values, and for runs and bitmaps how many positions lie before each run or word."""
        first = np.flatnonzero(np.concatenate([[True], np.diff(low) != 1]))
        if 4 * len(first) <= min(2 * len(low), CONTAINER // 8):
            return "runs", low[first], first
        if 2 * len(low) <= CONTAINER // 8:
            return "array", low, None
        bits = np.zeros(CONTAINER, dtype=bool)
        bits[low] = True
        words = np.packbits(bits, bitorder="little").view("<u8")
        return "bitmap", words, np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    def select(self, nth: int) -> int:
        """The ``nth`` position, from 0."""
        at = int(np.searchsorted(self.before, nth, side="right")) - 1
        kind, values, before = self.containers[at]
        nth -= int(self.before[at])
        if kind == "array":
            low = int(values[nth])
        else:
            part = int(np.searchsorted(before, nth, side="right")) - 1
            nth -= int(before[part])
            if kind == "runs":
                low = int(values[part]) + nth
            else:
                low = 64 * part + int(np.flatnonzero(np.unpackbits(values[part : part + 1].view(np.uint8), bitorder="little"))[nth])
        return (int(self.keys[at]) << 16) + low


def unit_boundaries(text: str) -> BoundarySet:
    """Where the units of ``text`` begin and end, counted in characters: one more than there are units."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letters = ((codes | 32) - np.uint32(97)) < 26
    inside = letters[:-1] & letters[1:]
    return BoundarySet(np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(codes)]] if len(codes) else [[0]]).astype(np.int64))


def draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that follow from the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint").alias(f"draw_{n}") for n in range(4)]


def rearrange(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", seed: int = 1,
              plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` per row: ``n`` units, and the text as rearranged.

    ``plain_percent`` of all texts stay as they are; of the others ``suffix_first_percent`` begin with the suffix.
    """
    id_type = documents.select(id_column).schema[0].dataType.simpleString()
    names = [id_column, "n", "form", "prefix_chars", "middle_chars", "output"]

    def cut(text: str, first: int, second: int, third: int, fourth: int):
        ends = unit_boundaries(text)
        n = len(ends) - 1
        if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or third % 100 >= 100 - plain_percent:
            return n, PLAIN, None, None, text
        start, end = (ends.select(at) for at in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
        if fourth % 100 < suffix_first_percent:
            return n, SUFFIX_FIRST, start, end - start, suffix + prefix + middle
        return n, PREFIX_FIRST, start, end - start, prefix + suffix + middle

    def rearranged(batches):
        for batch in text_slices(batches, 1, 4 << 20):
            rows = [cut(text or "", *numbers) for text, *numbers in zip(*(column.to_pylist() for column in batch.columns[1:]))]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)], names=names)

    return documents.select(F.col(id_column), F.col(text_column).cast("string"), *draws(id_column, seed)).mapInArrow(
        rearranged, f"`{id_column}` {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def restore(output: str = "output", form: str = "form") -> Column:
    """The text as it was, from its rearranged ``output`` and its ``form``."""
    def part(marker: str, *others: str) -> Column:
        found = F.split_part(F.col(output), F.lit(marker), F.lit(2))
        for other in others:
            found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    whole = F.concat(part(PREFIX, SUFFIX, MIDDLE), part(MIDDLE, PREFIX, SUFFIX), part(SUFFIX, PREFIX, MIDDLE))
    return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(whole)
