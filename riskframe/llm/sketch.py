"""A counting sketch of fixed size, filled by all partitions and merged.

Its counters only tell "at most once" from "twice or more". A value that occurs twice always
shows as repeated; a single one may, when others share its counter.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.words import pieces

SLICES = 64


def repeated_counters(documents: DataFrame, counters_of: Callable[[pa.Array], np.ndarray], width_bits: int) -> np.ndarray:
    """Bits (packed) of the ``2 ** width_bits`` counters that were hit at least twice.

    ``counters_of`` gives the counters that some texts hit. Partitions send only counters that
    they hit; the merge is shared out by slices. The result's size depends on the width alone.
    """
    per_slice = (1 << width_bits) // SLICES

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for begin, end in pieces(table.column(0), 2 << 20):
                hits = np.sort(counters_of(table.column(0).slice(begin, end - begin)))
                heads = np.flatnonzero(np.concatenate(([True], hits[1:] != hits[:-1]))) if len(hits) else np.zeros(0, np.int64)
                n = np.diff(np.concatenate((heads, [len(hits)])))
                hits = hits[heads]
                # A counter's place in its slice, with the lowest bit set where it is past one.
                packed = ((hits % per_slice) << 1 | (n > 1)).astype(np.uint32)
                ends = np.searchsorted(hits, np.arange(SLICES + 1) * per_slice)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array(range(SLICES), pa.int32()),
                    "counters": pa.array([packed[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                })

    def merge(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        more: dict[int, np.ndarray] = {}
        for table in tables:
            for part, counters in zip(table.column(0).to_pylist(), table.column(1)):
                if part not in once:
                    once[part], more[part] = np.zeros(per_slice, dtype=bool), np.zeros(per_slice, dtype=bool)
                packed = np.frombuffer(counters.as_buffer(), dtype=np.uint32)
                at = packed >> 1
                more[part][at] |= once[part][at] | (packed & 1).astype(bool)
                once[part][at] = True
        for part, bits in more.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    sketches = documents.select("text").mapInArrow(count, "slice int, counters binary").repartition("slice")
    out = np.zeros((SLICES, per_slice // 8), dtype=np.uint8)
    for row in sketches.mapInArrow(merge, "slice int, bits binary").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.reshape(-1)


def is_repeated(bits: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Whether each counter was hit at least twice."""
    return (bits[counters >> 3] >> (7 - (counters & 7)).astype(np.uint8) & 1).astype(bool)
