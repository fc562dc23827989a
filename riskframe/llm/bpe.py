"""Byte-level BPE encoding by speculation, and decoding.

Each word is first split greedily into the longest vocabulary tokens. That split is the exact
BPE result if no merge could have joined tokens across any of its boundaries, which is checked
for all new token pairs at once in numpy. Only words with a failing pair are merged step by
step. Words repeat a lot, so every task keeps the results it has worked out.
"""
from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.grams import batches

# How the tokenizer cuts a text into words before merging. \s is spelled out because the
# regex module counts more characters as white space than the tokenizer does.
_BLANK = r"\t-\r\x20\x85\xa0  -     　"
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _BLANK + r"\p{L}\p{N}]+"
    r"|[" + _BLANK + r"]+(?![^" + _BLANK + r"])|[" + _BLANK + r"]+"
)
_NEVER = 1 << 30

# Bytes from which a heap beats searching all pairs of a word.
LONG_WORD = 24


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encoder and decoder for a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, definition: str, cache_size: int = 400_000):
        spec = json.loads(definition)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if all(c in letters for c in t)}
        self.ids = {b: i for i, b in self.token_bytes.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: s.encode() for s, i in self.special.items()}
        for s in self.special.values():
            self.ids = {b: i for b, i in self.ids.items() if i != s}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> (rank, merged token)
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.reach: dict[bytes, int] = {}  # first three bytes -> length of the longest such token
        for raw in self.ids:
            self.reach[raw[:3]] = max(len(raw), self.reach.get(raw[:3], 0))
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache_size = cache_size
        self.known: dict[str, tuple[int, str]] = {}  # word -> number of tokens, ids as text
        self.fits: dict[tuple[int, int], bool] = {}
        self._prepare_edges()

    def _prepare_edges(self) -> None:
        """Tokens on the left and right edge of each token's merge tree, with the rank of the
        merge that ends each of them, as arrays for the vectorised pair check."""
        keys = np.array([a << 32 | b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order]
        made = {}
        for (a, b), (rank, token) in self.merges.items():
            made.setdefault(token, (rank, a, b))
        size = max(self.token_bytes) + 1
        self.whole = np.ones(size, dtype=bool)  # whether merging a token's own bytes gives the token
        edges: tuple[list, list] = ([[]] * size, [[]] * size)
        for token in range(size):
            for side in (0, 1):
                chain, at, ends = [], token, _NEVER
                while True:
                    chain.append((at, ends))
                    if at not in made:
                        break
                    ends, at = made[at][0], made[at][1 + side]
                edges[side][token] = chain
        deepest = max(len(c) for side in edges for c in side)
        self.edge = np.full((2, size, deepest, 2), -1, dtype=np.int64)
        for side in (0, 1):
            for token, chain in enumerate(edges[side]):
                self.edge[side, token, : len(chain)] = chain
        for token, raw in self.token_bytes.items():
            if len(raw) > 1 and self.ids.get(raw) == token:
                self.whole[token] = self.merge(raw) == [token]

    def merge(self, raw: bytes) -> list[int]:
        """Exact BPE: join the pair of lowest rank, leftmost first, until none is left."""
        if len(raw) > LONG_WORD:
            return self.merge_long(raw)
        parts = [self.ids[raw[i : i + 1]] for i in range(len(raw))]
        merges, none = self.merges, (_NEVER, -1)
        steps = [merges.get(p, none) for p in zip(parts, parts[1:])]
        while steps and (best := min(steps))[0] < _NEVER:
            at = steps.index(best)
            parts[at : at + 2] = [best[1]]
            del steps[at]
            if at:
                steps[at - 1] = merges.get((parts[at - 1], parts[at]), none)
            if at < len(steps):
                steps[at] = merges.get((parts[at], parts[at + 1]), none)
        return parts

    def merge_long(self, raw: bytes) -> list[int]:
        """The same result from a heap of pairs and linked neighbours: time in proportion to n log n."""
        parts = [self.ids[raw[i : i + 1]] for i in range(len(raw))]
        merges, size = self.merges, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(merges[p][0], at, p) for at, p in enumerate(zip(parts, parts[1:])) if p in merges]
        heapify(waiting)
        while waiting:
            _, at, pair = heappop(waiting)
            gone = after[at]
            if gone == size or (parts[at], parts[gone]) != pair:
                continue  # one of the two has been joined to another part since
            parts[at], parts[gone] = merges[pair][1], -1
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < size and (pair := (parts[left], parts[right])) in merges:
                    heappush(waiting, (merges[pair][0], left, pair))
        return [p for p in parts if p >= 0]

    def longest_tokens(self, raw: bytes) -> list[int]:
        """The speculative split: at each place the longest token that matches."""
        ids, reach = self.ids, self.reach
        out, at, size = [], 0, len(raw)
        while at < size:
            end = at + (reach.get(raw[at : at + 3]) or 2)
            while (token := ids.get(raw[at:end])) is None:
                end -= 1
            out.append(token)
            at = min(end, size)
        return out

    def check_pairs(self, pairs: list[tuple[int, int]]) -> None:
        """Find for each pair whether BPE keeps the boundary between its two tokens.

        A merge across the boundary happens if its rank comes before the merges that take its
        two tokens away; at equal rank the one further left goes first.
        """
        left, right = np.array(pairs, dtype=np.int64).T
        broken = np.zeros(len(pairs), dtype=bool)
        for i in range(self.edge.shape[2]):
            a, a_ends = self.edge[1, left, i].T
            for j in range(self.edge.shape[2]):
                b, b_ends = self.edge[0, right, j].T
                some = np.flatnonzero((a >= 0) & (b >= 0) & ~broken)
                if not len(some):
                    continue
                key = a[some] << 32 | b[some]
                found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[found] == key, self.pair_ranks[found], _NEVER)
                broken[some] = (rank < a_ends[some]) & (rank <= b_ends[some]) & (rank < _NEVER)
        self.fits.update(zip(pairs, ~broken))

    def learn(self, words: set[str]) -> None:
        """Work out the tokens of words not met before."""
        guesses = {w: self.longest_tokens(w.encode("utf-8", "surrogatepass")) for w in words}
        pairs = {p for g in guesses.values() for p in zip(g, g[1:])} - self.fits.keys()
        if pairs:
            self.check_pairs(list(pairs))
        for word, tokens in guesses.items():
            if not (all(self.whole[t] for t in tokens) and all(self.fits[p] for p in zip(tokens, tokens[1:]))):
                tokens = self.merge(word.encode("utf-8", "surrogatepass"))
            self.known[word] = (len(tokens), ",".join(map(str, tokens)))

    def encode(self, texts: list[str]) -> list[tuple[int, str]]:
        """For each text, its number of tokens and their ids joined by commas."""
        split = [[p for p in (self.specials.split(t) if self.specials else [t]) if p] for t in texts]
        words = [[[p] if p in self.special else self.words.findall(p) for p in parts] for parts in split]
        if len(self.known) > self.cache_size:
            self.known.clear()
            self.fits.clear()
        self.known.update({s: (1, str(i)) for s, i in self.special.items()})
        known = self.known
        self.learn({w for parts in words for part in parts for w in part if w not in known})
        out = []
        for parts in words:
            found = [known[w] for part in parts for w in part]
            out.append((sum([n for n, _ in found]), ",".join([ids for _, ids in found])))
        return out

    def decode(self, ids: str) -> str:
        """The text of ids joined by commas; bytes that are no valid UTF-8 become U+FFFD."""
        return self.decode_ids(map(int, ids.split(","))) if ids else ""

    def decode_ids(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def load_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON file: a local file of the submitting machine, or one that Spark can open."""
    try:
        with open(path, encoding="utf-8") as f:
            return f.read()
    except FileNotFoundError:
        return spark.read.text(path, wholetext=True).first()[0]


_encoders: dict[str, BytePairEncoder] = {}


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) -> ``doc_id``, ``ids`` (array of token ids), ``decoded`` text.

    A null text counts as empty: no tokens. Rows are kept as they are, repeated ones too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    name = hashlib.sha256(definition.encode()).hexdigest()

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:  # stays in the worker for its next tasks
            _encoders[name] = BytePairEncoder(shared.value)
        encoder = _encoders[name]
        for table in tables:
            done = 0
            for part in batches(table.column(1).to_pylist(), 1_000_000):
                found = encoder.encode(part)
                ends = np.cumsum([0, *(n for n, _ in found)], dtype=np.int32)
                ids = np.fromstring(",".join([ids for n, ids in found if n]), dtype=np.int32, sep=",")
                decoded = pa.array([encoder.decode_ids(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())
                columns = [table.column(0).slice(done, len(part)), pa.ListArray.from_arrays(ends, ids), decoded]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
                done += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, decoded string"
    )
