"""SentencePiece encoding and decoding by suffix-array matching.

The words of a batch that weren't seen before are joined to one text, and its
suffix array is built.  A binary search for every piece of the vocabulary gives
the range of suffixes that begin with it, hence all its occurrences.
Sorted by where they end, these are the edges of a lattice over the words.
Relaxing them in that order leaves one edge into each position: the piece that
byte-pair merging would end there, which is the one that merging would
leave apart from the piece before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
"""How pieces write a space; in a text this character counts as one."""

CHUNK_CHARS = 1_500_000
CACHED_WORDS = 400_000

_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """A byte-pair vocabulary with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        self.size = file.vocab_size()
        names = [file.id_to_piece(i) for i in range(self.size)]
        special = [file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i) for i in range(self.size)]
        self.byte_ids = {int(n[3:5], 16): i for i, n in enumerate(names) if file.is_byte(i)}
        self.ids = {n: i for i, n in enumerate(names) if not special[i]}
        self.scores = {n: file.get_score(i) for n, i in self.ids.items()}
        values = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.bytes = [values.get(i, b"" if special[i] else n.replace(SPACE, " ").encode()) for i, n in enumerate(names)]
        self.names = names
        reached = [n for n in self.ids if self.merged(n) == [n]]
        self.longest = max(map(len, reached))
        self.pieces = np.array([self.ids[n] for n in reached], dtype=np.int64)
        self.lengths = np.array([len(n) for n in reached], dtype=np.int64)
        self.letters = np.zeros((len(reached), self.longest), dtype=np.uint32)
        for row, name in zip(self.letters, reached):
            row[:len(name)] = [ord(c) for c in name]
        self.words: dict[str, bytes] = {}
        self.known, self.apart = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=bool)

    def merged(self, text: str) -> list[str]:
        """Merge the pair with the best score, the leftmost of equals, until no pair is a piece.

        Possible pairs wait in a heap, so a run of a million spaces takes seconds.
        """
        size, scores = len(text), self.scores
        end_of, start_of = list(range(1, size + 1)), list(range(-1, size))
        waiting = [(-scores[text[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if text[i:i + 2] in scores]
        heapify(waiting)
        while waiting:
            _, start, middle, end = heappop(waiting)
            if end_of[start] != middle or end_of[middle] != end:
                continue  # One of the two has been merged with another neighbour.
            end_of[start], end_of[middle], start_of[end] = end, 0, start
            before = start_of[start]
            if start and text[before:end] in scores:
                heappush(waiting, (-scores[text[before:end]], before, start, end))
            if end < size and text[start:end_of[end]] in scores:
                heappush(waiting, (-scores[text[start:end_of[end]]], start, end, end_of[end]))
        return [text[start:end] for start, end in enumerate(end_of) if end]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two neighbouring pieces as they are; answers are kept."""
        pairs = left * self.size + right
        new = np.unique(pairs)
        new = new[self.known[np.minimum(np.searchsorted(self.known, new), len(self.known) - 1)] != new]
        if len(new):
            names = self.names
            found = []
            for pair in new.tolist():
                a, b = names[pair // self.size], names[pair % self.size]
                found.append(a + b not in self.ids and self.merged(a + b) == [a, b])
            at = np.searchsorted(self.known, new)
            self.known, self.apart = np.insert(self.known, at, new), np.insert(self.apart, at, found)
        return self.apart[np.searchsorted(self.known, pairs)]

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and row in the vocabulary of every occurrence of every piece."""
        order = suffix_array(text, self.longest)
        padded = np.append(text, np.zeros(self.longest, dtype=np.uint32))
        across, rows = np.arange(self.longest), np.arange(len(self.pieces))
        inside = across < self.lengths[:, None]

        def bound(past_equal: bool) -> np.ndarray:
            low, high = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), len(order))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                found = padded[order[middle][:, None] + across]
                differs = (found != self.letters) & inside
                first = differs.argmax(axis=1)
                before = found[rows, first] < self.letters[rows, first]
                before = np.where(differs[rows, first], before, past_equal) & (low < high)
                low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
            return low

        first, last = bound(False), bound(True)
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return order[places], np.repeat(rows, counts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts, rows = self._occurrences(text)
        lengths, pieces = self.lengths[rows], self.pieces[rows]
        # A character that is no piece stands for its bytes and never merges.
        covered = text == 0
        covered[starts[lengths == 1]] = True
        covered[begins + sizes] = True
        lone = np.flatnonzero(~covered)
        starts, lengths = np.append(starts, lone), np.append(lengths, np.ones(len(lone), dtype=np.int64))
        pieces = np.append(pieces, self.size + text[lone].astype(np.int64))
        ends = starts + lengths
        depth = ends - begins[np.searchsorted(begins, starts, side="right") - 1]
        if depth.max() < 2**16:
            depth = depth.astype(np.uint16)
        by_end = np.argsort(depth, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(depth[by_end].astype(np.int64)) != 0))
        into, came = np.full(len(text) + 1, -1, dtype=np.int64), np.zeros(len(text) + 1, dtype=np.int64)
        for low, high in zip(cuts, np.append(cuts[1:], len(by_end))):
            edges = by_end[low:high]
            before, piece = into[starts[edges]], pieces[edges]
            good = (before == -1) | (before >= self.size) | (piece >= self.size)
            check = np.flatnonzero(~good)
            good[check] = self._stay_apart(before[check], piece[check])
            into[ends[edges[good]]], came[ends[edges[good]]] = piece[good], starts[edges[good]]
        used, at, floor = np.zeros(len(text) + 1, dtype=bool), begins + sizes, begins
        while len(at):
            used[at] = True
            at = came[at]
            at, floor = at[at > floor], floor[at > floor]
        ids = into[used]
        counts = np.add.reduceat(used[:-1].astype(np.int64), begins + 1) if len(begins) else np.zeros(0, dtype=np.int64)
        out, start, plain = [], 0, ids.astype("<u4").tobytes()
        strange = np.append(0, np.cumsum(ids >= self.size))
        for stop in np.cumsum(counts).tolist():
            if strange[stop] == strange[start]:
                out.append(plain[4 * start:4 * stop])
            else:
                spelt: list[int] = []
                for i in ids[start:stop].tolist():
                    spelt += [i] if i < self.size else [self.byte_ids[b] for b in chr(i - self.size).encode("utf-8", "replace")]
                out.append(np.array(spelt, dtype="<u4").tobytes())
            start = stop
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit piece ids of each text; an empty text has none."""
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        split = []
        for text in texts:
            marked = SPACE + text.replace(" ", SPACE) if text else ""
            split.append(_UNITS.findall(marked))
        new: list[str] = []
        size = 0
        for word in [*set().union(*split).difference(self.words), None]:
            if new and (word is None or size + len(word) > CHUNK_CHARS):
                self.words.update(zip(new, self._encode_words(new)))
                new, size = [], 0
            if word is not None and (SPACE * 2 in word or "\0" in word):
                # Runs of spaces are pieces of equal score, where order decides.
                self.words[word] = b"".join(
                    np.array([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode("utf-8", "replace")], dtype="<u4").tobytes()
                    for p in self.merged(word)
                )
            elif word is not None:
                new.append(word)
                size += len(word) + 1
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of piece ids, without the space that every text begins with."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")[1:]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` characters."""
    rank = np.zeros(len(text), dtype=np.uint64)
    padded = np.append(text, np.zeros(3, dtype=np.uint32)).astype(np.uint64)
    for k in range(3):
        rank = (rank << np.uint64(21)) | padded[k:k + len(text)]
    length = 3
    while True:
        order = np.argsort(rank, kind="stable")
        if length >= depth:
            return order
        level = np.zeros(len(text), dtype=np.uint64)
        level[order] = np.cumsum(np.append(1, np.diff(rank[order]) != 0)).astype(np.uint64)
        rank = level << np.uint64(32)
        rank[:-length] |= level[length:]
        length *= 2


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model for all tasks of a worker process, so that they share its words."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, its piece ``ids``, their number and whether decoding them gives the text back.

    A null text counts as empty and has no ids.  Repeated rows come back
    repeated.  A text that holds U+2581 itself decodes to spaces there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                rows = batch.slice(at, 2000)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                found = model.encode(texts)
                counts = np.array([len(x) // 4 for x in found], dtype=np.int64)
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
                same = pa.array([model.decode(x) == t for x, t in zip(found, texts)])
                yield pa.record_batch([rows.column(0), ids, pa.array(counts), same], names=["doc_id", "ids", "n_ids", "round_trip"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, round_trip boolean")
