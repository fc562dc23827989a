"""SentencePiece BPE encoding that knows which bytes of the text every piece came from, and decoding.

A text is first normalised: at each place the longest entry of the model's compiled character map
is replaced, and every character written remembers where in the source its entry began. Pieces are
found in the normalised text, word by word, and their edges are looked up in that alignment, which
gives byte spans of the original text. Words repeat a lot, so every task keeps the results it has
worked out.
"""
from __future__ import annotations

import codecs
import hashlib
import heapq
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.grams import batches

SPACE = "▁"  # stands for a space in pieces
NEVER = float("inf")
LONG_WORD = 100
# Letters and the marks on them, as far as 16 bits reach.
LETTERS = "".join(chr(c) for c in range(1 << 16) if unicodedata.category(chr(c))[0] in "LM")
# Ways to cut a text into words, finest first: spaces and then letters or other characters; spaces
# and then anything else; not at all.
WORD_PATTERNS = [re.compile(p) for p in (
    f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}{LETTERS}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")]
UNKNOWN_SURFACE = " ⁇ "
# Kinds of pieces in model files.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

codecs.register_error("one_mark_per_byte", lambda e: ("�", e.start + 1))


def _message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def character_map(compiled: bytes) -> dict[str, str]:
    """Entries of a compiled character map: a double-array trie of UTF-8 keys, then the replacements.

    In a trie unit, bits 0-7 and 31 are the label, bit 8 says that a key ends here, and the rest
    is the distance to the children, in steps of 256 if bit 9 is set. A key's value is the place
    of its replacement, which a zero byte ends.
    """
    if not compiled:
        return {}
    size = struct.unpack("<I", compiled[:4])[0]
    units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").astype(np.int64)
    replacements = compiled[4 + size :]
    labels = np.arange(1, 256)
    distance = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    out, waiting = {}, [(b"", int(distance(units[0])))]
    while waiting:
        key, base = waiting.pop()
        places = base ^ labels
        inside = places < len(units)
        for label in labels[inside][(units[places[inside]] & 0x800000FF) == labels[inside]].tolist():
            place, longer = base ^ label, key + bytes([label])
            child = place ^ int(distance(units[place]))
            if units[place] & 256:
                start = int(units[child]) & 0x7FFFFFFF
                out[longer] = replacements[start : replacements.index(b"\0", start)]
            waiting.append((longer, child))
    return {k.decode(): v.decode() for k, v in out.items()}


class PieceEncoder:
    """Encoder and decoder for a SentencePiece model file of the BPE kind."""

    def __init__(self, model: bytes, cache_size: int = 300_000):
        pieces, rules = [], {}
        for field, value in _message(model):
            if field == 1:
                piece = dict(_message(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field == 2 and dict(_message(value)).get(3, 1) != 2:
                raise ValueError("not a BPE model")
            elif field == 3:
                rules |= dict(_message(value))
        if any(kind in (USER_DEFINED, UNUSED) for _, _, kind in pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        self.merged = {p: -score for p, score, kind in pieces if kind == NORMAL}  # lower merges first
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.byte_ids = [i for _, i in sorted((p, i) for i, (p, _, kind) in enumerate(pieces) if kind == BYTE)]
        self.unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        self.end = next(i for i, p in enumerate(pieces) if p[0] == "</s>")
        self.longest = max(map(len, self.ids))
        byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.surfaces = [
            bytes([byte_of[i]]) if kind == BYTE else b"" if kind == CONTROL
            else (UNKNOWN_SURFACE if kind == UNKNOWN else p.replace(SPACE, " ")).encode()
            for i, (p, _, kind) in enumerate(pieces)
        ]
        self.spaced = {i for p, i in self.ids.items() if p[0] == SPACE}
        self.prefix, self.squeeze, self.escape = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        self.map = character_map(rules.get(2, b""))
        self.map_reach = max(map(len, self.map), default=0)
        firsts = "".join(sorted({re.escape(k[0]) for k in self.map}))
        self.map_starts = re.compile(f"[{firsts}]") if firsts else None
        # Words can be merged apart from each other if no piece reaches from one into the next.
        self.words = next(p for p in WORD_PATTERNS if all(p.fullmatch(piece) for piece in self.ids))
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {}  # word -> its pieces, as ``learn`` packs them
        self.older: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray, int]:
        """Normalised text, the source byte that each of its characters and its end came from, and all source bytes."""
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        source = np.zeros(len(text) + 1, dtype=np.int32)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=source[1:])
        size, lead = int(source[-1]), 0  # characters that make spaces in front
        while self.squeeze and lead < len(text) and (entry := self._entry(text, lead))[1] == " ":
            lead += entry[0]
        first, any_left = source[lead : lead + 1], lead < len(text)
        if self.map_starts and self.map_starts.search(text):
            text, at = self._mapped(text)
            source = source[at]
        if self.squeeze:
            blank = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == 32
            kept = np.flatnonzero(~(blank & np.concatenate(([True], blank[:-1]))))
            text = "".join([text[i] for i in kept]) if len(kept) < len(text) else text
            source = np.append(source[kept], source[-1])
        if any_left and self.prefix:
            text, source = " " + text, np.concatenate((first, source))
        if self.escape:
            text = text.replace(" ", SPACE)
        if self.squeeze:
            text = text.rstrip(SPACE if self.escape else " ")
        return text, source[: len(text) + 1], size

    def _entry(self, text: str, start: int) -> tuple[int, str]:
        """Length and replacement of the longest map entry at a place, else one character as it is."""
        for size in range(min(self.map_reach, len(text) - start), 0, -1):
            if (new := self.map.get(text[start : start + size])) is not None:
                return size, new
        return 1, text[start]

    def _mapped(self, text: str) -> tuple[str, np.ndarray]:
        """Replace the longest map entry at each place; also the source character of each character."""
        out, at, done = [], [], 0
        while found := self.map_starts.search(text, done):
            start = found.start()
            out.append(text[done:start])
            at.append(np.arange(done, start))
            size, new = self._entry(text, start)
            out.append(new)
            at.append(np.full(len(new), start))
            done = start + size
        return "".join([*out, text[done:]]), np.concatenate([*at, np.arange(done, len(text) + 1)])

    def merge(self, word: str) -> list[str]:
        """Join neighbours into the piece of best score, leftmost first, until none is left."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        parts, cost = list(word), self.merged.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) < NEVER:
            at = costs.index(best)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], NEVER)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], NEVER)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same with a queue, which takes longer for short words but hardly slows down for long ones."""
        size, merged, longest = len(word), self.merged, self.longest
        ends = [*range(1, size + 1), 0]  # end of the part that starts here (0: none does)
        starts = [0, *range(size)]  # start of the part that ends here
        heap = [(merged[pair], i, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in merged]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has been joined with another part since
            ends[middle], ends[start], starts[end] = 0, end, start
            if start and end - (left := starts[start]) <= longest and (cost := merged.get(word[left:end])) is not None:
                heapq.heappush(heap, (cost, left, end))
            if end < size and ends[end] - start <= longest and (cost := merged.get(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (cost, start, ends[end]))
        parts, at = [], 0
        while at < size:
            parts.append(word[at : ends[at]])
            at = ends[at]
        return parts

    def learn(self, word: str) -> bytes:
        """The pieces of a word: 64 bits each, the id in the lower half, and above it the characters covered.

        An unknown character becomes its bytes, the last of which covers it.
        """
        if word in self.older:
            found = self.known[word] = self.older[word]
            return found
        ids, out = self.ids, []
        for part in self.merge(word):
            if (piece := ids.get(part)) is not None:
                out.append(piece | len(part) << 32)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in part.encode()]
                out[-1] |= 1 << 32
            else:
                out.append(self.unknown | 1 << 32)
        found = self.known[word] = array("q", out).tobytes()
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces and of its end, and where in its UTF-8 bytes each begins and ends."""
        if len(self.known) > self.cache_size:  # words met again come back from the older half
            self.known, self.older = {}, self.known
        normal, source, size = self.normalise(text)
        known, learn = self.known.get, self.learn
        found = np.frombuffer(b"".join([known(w) or learn(w) for w in self.words.findall(normal)]) + array("q", [self.end]).tobytes(), dtype=np.int64)
        ids, lengths = found.astype(np.int32), found >> 32  # the cast keeps the lower half
        ends = np.cumsum(lengths)
        begins, ends = source[ends - lengths], source[ends]
        begins[-1] = ends[-1] = size
        return ids, begins, ends

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids, without the space that encoding puts in front."""
        surfaces, front = [self.surfaces[i] for i in ids], 0
        if self.prefix or self.squeeze:
            for i, surface in zip(ids, surfaces):
                front += i in self.spaced
                if surface and not (self.squeeze and surface == b" " and i in self.spaced):
                    break
        return b"".join(surfaces).decode("utf-8", "one_mark_per_byte")[front:]


def load_model(spark: SparkSession, path: str) -> bytes:
    """Read a model file: a local file of the submitting machine, or one that Spark can open."""
    try:
        with open(path, "rb") as f:
            return f.read()
    except FileNotFoundError:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) -> ``doc_id``, ``ids``, ``begins``, ``ends``, ``decoded``.

    ``ids`` are the piece ids with the end id last. Piece ``i`` stands for the bytes from
    ``begins[i]`` up to ``ends[i]`` of the text in UTF-8; the space added in front, the end id and
    all but the last byte of an unknown character stand for none. ``decoded`` is the text of the
    ids. A null text counts as empty: only the end id. Rows are kept as they are, repeated ones
    too. A very long text or word takes time in proportion to its length, but for a logarithm.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    name = hashlib.sha256(model).hexdigest()

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:  # stays in the worker for its next tasks
            _encoders[name] = PieceEncoder(shared.value)
        encoder = _encoders[name]
        for table in tables:
            done = 0
            for part in batches(table.column(1).to_pylist(), 4_000_000):
                found = [encoder.encode(t) for t in part]
                stops = np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32)
                lists = [pa.ListArray.from_arrays(stops, np.concatenate(values)) for values in zip(*found)]
                decoded = pa.array([encoder.decode(ids.tolist()) for ids, _, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [table.column(0).slice(done, len(part)), *lists, decoded], ["doc_id", "ids", "begins", "ends", "decoded"])
                done += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string"
    )
