"""Passages that repeat anywhere in a corpus, found with a count-min prefilter.

A window is ``length`` consecutive words. Counting all windows exactly would shuffle the whole
corpus many times over, so a first pass only estimates: each window is represented by the
smallest hash among its shorter word runs, and equal windows have equal representatives. Every
partition counts its representatives in a sketch; the merged sketch never counts too few. A
second pass groups, exactly, just those windows that the sketch holds for repeated.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.sketch import is_repeated, repeated_counters
from riskframe.llm.spread import PARTS, part_of
from riskframe.llm.words import Words, mix, pieces, split_words, text_bytes, text_codes, window_hashes

RUN = 8  # words in the runs that represent windows
WIDTH_BITS = 26  # counters in each of the sketch's two rows
_SECOND_BASE = 0xD6E8FEB86659FD93


def representatives(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text, the position of each one's representative run, and
    the hashes of all runs. Of equal hashes the leftmost run stands for the window."""
    codes = window_hashes(words.code, RUN)
    span = length - RUN + 1
    if len(codes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), codes
    best, width = np.arange(len(codes)), 1
    while width < span:
        step = min(width, span - width)
        a, b = best[: len(best) - step], best[step:]
        best = np.where(codes[a] <= codes[b], a, b)
        width += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    windows = np.flatnonzero(text[: len(best)] == text[length - 1 : length - 1 + len(best)])
    return windows, best[windows], codes


def _cells(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counter of each hash in the first and in the second row."""
    shift = np.uint64(64 - WIDTH_BITS)
    return (codes >> shift).astype(np.int64), (mix(codes) >> shift).astype(np.int64) + (1 << WIDTH_BITS)


def repeated_cells(documents: DataFrame, length: int) -> np.ndarray:
    """Counters of the merged sketch that reached two representatives."""

    def cells(texts: pa.Array) -> np.ndarray:
        _, chosen, codes = representatives(split_words(*text_bytes(texts)), length)
        return np.concatenate(_cells(codes[np.unique(chosen)]))

    return repeated_counters(documents, cells, WIDTH_BITS + 1)


def _keys(words: Words, part: pa.Array) -> np.ndarray:
    """Key of each text: a hash of its words, with the document's part in the lowest bits, so
    that many copies of one text do not share a key."""
    return text_codes(words) // PARTS * PARTS + part.to_numpy(zero_copy_only=False)


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """First words of all windows that also start elsewhere: ``text_code``, ``starts`` (int32 array
    as binary; one text may have several rows).

    Windows are grouped by 96 bits of hash, in buckets whose number follows the corpus size.
    """
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(documents, length))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 << int(np.clip(np.ceil(np.log2(max(1, size / 1_000_000))), 3, 24))
    kinds = [("a", "<i8"), ("b", "<i4"), ("text", "<i8"), ("start", "<i4")]
    schema = "bucket int, a binary, b binary, text binary, start binary"

    def repeats(columns: list[np.ndarray], most: int) -> list[np.ndarray]:
        """Sort by window; of the equal windows of one text keep ``most`` at the same place."""
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        extra = np.zeros(len(order), dtype=bool)
        extra[most:] = np.logical_and.reduce([c[most:] == c[: len(c) - most] for c in columns])
        return [c[~extra] for c in columns]

    def candidates(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for begin, end in pieces(table.column(0), 2 << 20):
                words = split_words(*text_bytes(table.column(0).slice(begin, end - begin)))
                windows, chosen, codes = representatives(words, length)
                runs = codes[chosen]
                keep = np.ones(len(runs), dtype=bool)
                for cell in _cells(runs):
                    keep &= is_repeated(sketch.value, cell)
                windows = windows[keep]
                if not len(windows):
                    continue
                text = np.searchsorted(words.first, windows, side="right") - 1
                columns = repeats([
                    window_hashes(words.code, length)[windows].astype(np.int64),
                    (window_hashes(words.code, length, _SECOND_BASE)[windows] >> np.uint64(32)).astype(np.int32),
                    _keys(words, table.column(1).slice(begin, end - begin))[text], (windows - words.first[text]).astype(np.int32),
                ], 2)
                # The first column is in order, so buckets are consecutive ranges of it.
                bucket = (columns[0] >> (64 - buckets.bit_length() + 1)).astype(np.int32)
                heads = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                ends = [*heads[1:].tolist(), len(bucket)]
                blobs = [pa.array([c[i:j].tobytes() for i, j in zip(heads.tolist(), ends)], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[heads]), *blobs], ["bucket", "a", "b", "text", "start"])

    def matches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of each bucket that stand in two places or more."""
        current, held = None, []

        def out() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            columns = repeats([np.concatenate(c) for c in zip(*held)], 2)
            held.clear()
            same = (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])
            many = np.concatenate((same, [False])) | np.concatenate(([False], same))
            text, start = repeats([c[many] for c in columns[2:]], 1)
            if len(text):
                heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
                ends = [*heads[1:].tolist(), len(text)]
                starts = [start[i:j].tobytes() for i, j in zip(heads.tolist(), ends)]
                yield pa.RecordBatch.from_pydict({"text_code": pa.array(text[heads]), "starts": pa.array(starts, pa.binary())})

        for table in tables:
            for bucket, *blobs in zip(table.column(0).to_pylist(), *[table.column(i) for i in range(1, 5)]):
                if bucket != current:
                    yield from out()
                    current = bucket
                held.append([np.frombuffer(b.as_buffer(), dtype=kind) for b, (_, kind) in zip(blobs, kinds)])
        yield from out()

    rows = documents.select("text", part_of("doc_id")).mapInArrow(candidates, schema)
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(matches, "text_code bigint, starts binary")


def remove_repeated(documents: DataFrame, length: int = 35) -> DataFrame:
    """Remove each word covered by a window that also starts anywhere else in the corpus.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (remaining words joined by a space), one row per document. All windows are judged
    on the input. Null and empty texts have no words; texts shorter than ``length`` words stay.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts with their codes, compressed for the shuffle."""
        packer = zstandard.ZstdCompressor(level=1)
        for table in tables:
            for begin, end in pieces(table.column(2)):
                texts = table.column(2).slice(begin, end - begin)
                packed = [packer.compress((t or "").encode()) for t in texts.to_pylist()]
                keys = pa.array(_keys(split_words(*text_bytes(texts)), table.column(1).slice(begin, end - begin)))
                yield pa.RecordBatch.from_arrays(
                    [table.column(0).slice(begin, end - begin), keys, pa.array(packed, pa.binary())], ["doc_id", "text_code", "packed"]
                )

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for frame in frames:
            rows = []
            for packed, starts in zip(frame["packed"], frame["starts"]):
                words = unpacker.decompress(packed).split()
                n = len(words)
                if starts is not None and len(starts):
                    at = np.unique(np.frombuffer(b"".join(starts), dtype=np.int32))
                    covered = np.cumsum(np.bincount(at, minlength=n + 1) - np.bincount(at + length, minlength=n + 1))[:n]
                    words = [words[i] for i in np.flatnonzero(covered == 0)]
                rows.append((n, n - len(words), b" ".join(words).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    starts = repeated_windows(documents, length).groupBy("text_code").agg(F.collect_list("starts").alias("starts"))
    coded = documents.select("doc_id", part_of("doc_id").alias("part"), "text").mapInArrow(
        pack, f"doc_id {kind}, text_code bigint, packed binary"
    )
    return coded.join(starts, "text_code", "left").select("doc_id", "packed", "starts").mapInPandas(
        clean, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string"
    )
