"""Pack tokenised documents into fixed windows: concatenate, then cut.

Documents are tokenised once and saved in the order of their partitions.
Prefix sums over the partitions' token totals give every document its place
in one global token stream, and the stream is cut every ``window`` tokens.  A
document that crosses a cut leaves one piece in each window, so only the very
last window can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.workspace import saved

END_OF_DOCUMENT = 1
"""Token id that closes every document."""

TOKENS = "doc_id long, part int, part_start long, doc_tokens long, ids binary"

RUN_ROWS = 2000
"""Texts that are encoded in one step."""

CACHED_WORDS = 600_000
"""Words whose ids a worker remembers.  When there are more, those found in the fewest steps go."""


class WordEncoder:
    """Token ids of whole texts for a byte-level tokenizer that never joins words across a space.

    Such a tokenizer cuts before every single space between two visible
    characters, so the ids of a text are those of its words in a row.  Every
    different word of many texts is encoded once, and frequent ones are
    remembered.  Texts with other white space around a space are encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # Byte-level tokenizers write a space as this letter.
        self.begins_word[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, int] = {}
        """Place of each word in the arrays below."""
        self.ids, self.sizes, self.steps = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32)
        return flat, np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))

    def places(self, words: list[str]) -> np.ndarray:
        """The place of each word that can follow a space, with its ids; -1 for white space and words beside it."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        found = np.fromiter(map(self.known.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(found < 0)
        missing = [k for k in missing.tolist() if (word := words[k]) and not word[0].isspace() and not word[-1].isspace()]
        new = [words[k] for k in missing]
        # Many words are encoded as one text, and parted again where a token begins with a space.
        flat, _ = self.encode([" " + " ".join(new[k:k + 1000]) for k in range(0, len(new), 1000)])
        sizes = np.diff(np.append(np.flatnonzero(self.begins_word[flat]), len(flat)))
        found[missing] = np.arange(len(new)) + len(self.sizes)
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        self.ids, self.sizes = np.append(self.ids, flat), np.append(self.sizes, sizes)
        self.steps = np.append(self.steps, np.zeros(len(new), dtype=np.int64))
        self.steps[found[found >= 0]] += 1
        return found

    def forget(self) -> None:
        """Keep the half of the words that were found in the most steps."""
        kept = np.zeros(len(self.sizes), dtype=bool)
        kept[np.argsort(-self.steps, kind="stable")[:CACHED_WORDS // 2]] = True
        place = np.cumsum(kept) - 1
        self.known = {word: int(place[k]) for word, k in self.known.items() if kept[k]}
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.sizes, self.steps = self.sizes[kept], self.steps[kept] // 2

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text and ``END_OF_DOCUMENT`` after it, all in a row, and how many each text has."""
        count = len(texts)
        lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        place, code = self.places(coded.dictionary.to_pylist()), coded.indices.to_numpy()
        sizes = pc.list_value_length(lists).to_numpy()
        first = np.cumsum(sizes) - sizes
        whole = ~np.logical_and.reduceat(place[code] >= 0, first)
        # Pieces: words after a space, then the first word of each text or all of it, then the end.
        heads = np.empty(count, dtype=object)
        heads[~whole] = coded.dictionary.take(pa.array(code[first[~whole]])).to_pylist()
        heads[whole] = texts.filter(pa.array(whole)).fill_null("").to_pylist()
        head_ids, head_sizes = self.encode(heads.tolist())
        ids = np.concatenate([self.ids, head_ids, np.array([END_OF_DOCUMENT], dtype=np.uint32)])
        lengths = np.concatenate([self.sizes, head_sizes, [1]])
        at = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(count), sizes)
        pieces = np.full(len(code) + count, len(lengths) - 1)
        places = np.arange(len(code)) + row
        pieces[places] = place[code]
        pieces[first + np.arange(count)] = len(self.sizes) + np.arange(count)
        kept = np.ones(len(pieces), dtype=bool)
        kept[places[whole[row]]] = False
        kept[first + np.arange(count)] = True
        owner = np.repeat(np.arange(count), sizes + 1)[kept]
        pieces = pieces[kept]
        taken = lengths[pieces]
        ends = np.cumsum(taken)
        stream = ids[np.repeat(at[pieces] - ends + taken, taken) + np.arange(ends[-1])]
        return stream, np.bincount(owner, taken, count).astype(np.int64)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def _tokenized(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, RUN_ROWS):
                rows = batch.slice(at, RUN_ROWS)
                ids, sizes = encoder(rows.column(1))
                offsets = np.append(0, np.cumsum(sizes))
                binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch(
                    [rows.column(0), pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(start + offsets[:-1]), pa.array(sizes),
                     binary.cast(pa.binary())],
                    names=["doc_id", "part", "part_start", "doc_tokens", "ids"],
                )
                start += int(offsets[-1])

    return run


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: its document, its tokens and its place in a window.

    ``start`` counts the document's tokens before the piece, ``offset`` those
    of its window before it; ``ids`` holds the piece's tokens as little-endian
    unsigned 32-bit numbers.  A null or empty text is its closing token alone;
    repeated rows are packed each for itself; an empty table gives no pieces.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = saved(rows.mapInArrow(_tokenized(tokenizer_path), TOKENS), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    # One row per partition of the scan, so the broadcast doesn't hold data.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_offset") + F.col("part_start"))
    cut = placed.withColumn(
        "sequence_id",
        F.explode(F.expr(f"sequence(at div {window}, (at + doc_tokens - 1) div {window})")),
    )
    start = F.greatest(F.col("sequence_id") * window - F.col("at"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * window - F.col("at"), F.col("doc_tokens"))
    return cut.select(
        "doc_id", start.alias("start"), (stop - start).alias("length"),
        F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (F.col("at") + start - F.col("sequence_id") * window).alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole windows for a trainer: ``sequence_id``, its ``ids`` and the boundary records of its pieces."""
    record = F.struct("offset", "doc_id", "start", "length", "ids")
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(record)).alias("pieces"))
    return rows.select(
        "sequence_id",
        F.aggregate("pieces.ids", F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b)).alias("ids"),
        F.transform("pieces", lambda p: p.dropFields("ids")).alias("pieces"),
    )
