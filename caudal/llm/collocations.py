"""Mine phrases of two and three words that stand together more often than chance.

Counting follows the stripes pattern.  Each word keys an associative counter of
the one and two words that come next; tasks count stripes over whole columns of
text and merge them elementwise after a shuffle.  One merged stripe yields the
counts of all its phrases.  The stripe of a very frequent word is split by what
follows, so that no task holds a large share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.workspace import saved

RUN_BYTES = 4_000_000
"""Text that one step counts; a longer document is a step of its own."""

SPLITS = 16
"""Parts that the stripe of a word has for each share of 1 / SHARES that the word has of all words."""
SHARES = 1000

PARTS = 8
"""Copies of each phrase count that rarer phrases look up, so that frequent words don't meet in one task."""

TOP_PARTS = 64
"""Parts of a language's phrases that are ranked on their own first."""

UNKNOWN = "und"

_END, _GAP = 10, 32
_KIND = np.arange(256, dtype=np.uint8)
_KIND[65:91] += 32
_KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _END
_KIND[[9, 32]] = _GAP


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (lang, text) in runs of about ``RUN_BYTES``."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            done = sizes[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(sizes, done + RUN_BYTES, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


class Words:
    """All words of a run of rows (lang, text), as codes of the different ones.

    A-Z is read as a-z, spaces and tabs part words, and punctuation and line
    breaks part pieces.  ``stripe`` holds the language and the word in one code.
    """

    def __init__(self, run: pa.RecordBatch):
        column = run.column(1).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = _KIND[np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]]
        offsets = offsets - offsets[0]
        shown = (data != _END) & (data != _GAP)
        first = shown.copy()
        first[1:] &= ~shown[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        first[edges] = shown[edges]
        starts = np.flatnonzero(first)
        lengths = np.add.reduceat(shown, starts, dtype=np.int64) if len(starts) else starts
        bounds = np.append(0, np.cumsum(lengths))
        text = pa.py_buffer(np.ascontiguousarray(data[shown]))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), text).dictionary_encode()
        langs = run.column(0).dictionary_encode()
        row = np.searchsorted(offsets, starts, side="right") - 1
        self.piece = np.searchsorted(np.flatnonzero(data == _END), starts) + row
        self.langs, self.known = langs.dictionary, words.dictionary
        self.code = words.indices.to_numpy().astype(np.int64)
        self.stripe = langs.indices.to_numpy()[row].astype(np.int64) * len(self.known) + self.code

    def lang(self, stripe: np.ndarray) -> pa.Array:
        return self.langs.take(pa.array(stripe // len(self.known))).cast(pa.string())

    def word(self, stripe: np.ndarray) -> pa.Array:
        return self.known.take(pa.array(stripe % len(self.known))).cast(pa.string())

    def stripe_of(self, keys: list[tuple[str, str]]) -> np.ndarray:
        """Codes of pairs of language and word, -1 for those not in the run."""
        lang, word = (
            pc.index_in(pa.array([key[k] for key in keys], found.type), found).fill_null(-1).to_numpy().astype(np.int64)
            for k, found in enumerate((self.langs, self.known))
        )
        return np.where((lang < 0) | (word < 0), -1, lang * len(self.known) + word)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of ``n`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    return keys[at], np.add.reduceat(n[order], at) if len(keys) else n


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        words = Words(run)
        stripe, n = np.unique(words.stripe, return_counts=True)
        if len(stripe):
            yield pa.record_batch([words.lang(stripe), words.word(stripe), pa.array(n, pa.int64())], names=["lang", "word", "n"])


def _stripes(heavy: dict[tuple[str, str], int]):
    """Stripes of each run: the word, what comes next after it, and how often.

    Next come two words with a space between them.  Where a piece ends, one or
    both are empty.  Stripes of ``heavy`` words come in parts, numbered from 1.
    """
    keys, sizes = list(heavy), np.array([*heavy.values(), 0], dtype=np.int64)

    def run_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            words = Words(run)
            if not len(words.code):
                continue
            nothing = len(words.known)
            ahead = []
            for k in (1, 2):
                later = np.full(len(words.code), nothing)
                later[:-k] = np.where(words.piece[k:] == words.piece[:-k], words.code[k:], nothing)
                ahead.append(later)
            table = pa.table({"stripe": words.stripe, "next": ahead[0] * (nothing + 1) + ahead[1]})
            table = table.group_by(["stripe", "next"], use_threads=False).aggregate([([], "count_all")])
            stripe, coded, n = (column.to_numpy() for column in table.columns)
            texts = pa.concat_arrays([words.known, pa.array([""], words.known.type)])
            second, third = (texts.take(pa.array(code)) for code in np.divmod(coded, nothing + 1))
            following = pc.binary_join_element_wise(second, third, pa.scalar(" ", texts.type))
            # Each entry of a heavy stripe goes to the same part in every task.
            codes = np.append(words.stripe_of(keys), np.iinfo(np.int64).max) if keys else np.array([np.iinfo(np.int64).max])
            by_code = np.argsort(codes)
            place = by_code[np.searchsorted(codes[by_code], stripe)]
            hit = np.flatnonzero(codes[place] == stripe)
            part = np.zeros(len(n), dtype=np.int64)
            hashes = pd.util.hash_array(following.take(pa.array(hit)).to_numpy(zero_copy_only=False), categorize=False)
            part[hit] = 1 + (hashes % sizes[place[hit]].astype(np.uint64)).astype(np.int64)
            group = stripe * (sizes.max() + 1) + part
            order = np.argsort(group)
            at = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
            bounds, heads = np.append(at, len(order)), order[at]
            nexts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), following.take(pa.array(order))), pa.scalar("\n", texts.type))
            yield pa.record_batch(
                [words.lang(stripe[heads]), words.word(stripe[heads]), pa.array(part[heads], pa.int32()), nexts.cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(n[order], pa.int32()))],
                names=["lang", "word", "part", "nexts", "counts"],
            )

    return run_stripes


def _merged(min_count: int):
    """Merge stripes that come sorted by word, and give the counts of their phrases.

    Phrases rarer than ``min_count`` are left out, except pairs in a part of a
    stripe, which have to be added up with those of its other parts.
    """
    def phrases(stripe: np.ndarray, code: np.ndarray, n: np.ndarray, nexts: pa.Array, heads: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = pc.split_pattern(nexts, " ")
        second, third = pc.list_element(words, 0).dictionary_encode(), pc.list_element(words, 1)
        seconds = len(second.dictionary)
        pairs, total = _summed(stripe * seconds + second.indices.to_numpy()[code], n)
        named = pc.not_equal(second.dictionary, "").to_numpy(zero_copy_only=False)[pairs % seconds]
        split = heads.column(2).to_numpy()[pairs // seconds] > 0
        kept = named & (split | (total >= min_count))
        pairs, total = pairs[kept], total[kept]
        often = np.flatnonzero(n >= min_count)
        often = often[pc.not_equal(third, "").to_numpy(zero_copy_only=False)[code[often]]]
        for own, following, count in (
            (pairs // seconds, [second.dictionary.take(pa.array(pairs % seconds)), pa.nulls(len(pairs), pa.string())], total),
            (stripe[often], [words.take(pa.array(code[often])) for words in (second.dictionary_decode(), third)], n[often]),
        ):
            columns = [heads.column(k).take(pa.array(own)) for k in (0, 1)] + [words.cast(pa.string()) for words in following]
            yield pa.record_batch([*columns, pa.array(count)], names=["lang", "w1", "w2", "w3", "f"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, open_nexts, open_n = None, pa.array([], pa.large_string()), np.zeros(0, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = pc.split_pattern(batch.column(3).cast(pa.large_string()), "\n")
            rows = pa.RecordBatch.from_arrays(batch.columns[:3], names=["lang", "word", "part"])
            if head is not None:
                rows = pa.concat_batches([head, rows])
            same = [pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False) for column in rows.columns]
            number = np.append(0, np.cumsum(~np.logical_and.reduce(same)))
            heads = rows.take(pa.array(np.flatnonzero(np.append(True, np.diff(number)))))
            stripe = np.append(np.zeros(len(open_n), dtype=np.int64), number[-batch.num_rows:][pc.list_parent_indices(lists).to_numpy()])
            n = np.append(open_n, pc.list_flatten(batch.column(4)).to_numpy().astype(np.int64))
            nexts = pa.concat_arrays([open_nexts, pc.list_flatten(lists)])
            # A whole stripe that is rare has no frequent phrase.  The last one may go on in the next batch.
            last = len(heads) - 1
            wanted = (np.bincount(stripe, n) >= min_count) | (heads.column(2).to_numpy() > 0)
            wanted[last] = True
            kept = np.flatnonzero(wanted[stripe])
            coded = nexts.take(pa.array(kept)).dictionary_encode()
            size = len(coded.dictionary)
            keys, n = _summed(stripe[kept] * size + coded.indices.to_numpy(), n[kept])
            stripe, code = np.divmod(keys, size)
            done = np.searchsorted(stripe, last)
            head, open_nexts, open_n = heads.slice(last), coded.dictionary.take(pa.array(code[done:])), n[done:]
            yield from phrases(stripe[:done], code[:done], n[:done], coded.dictionary, heads)
        if head is not None:
            yield from phrases(np.zeros(len(open_n), dtype=np.int64), np.arange(len(open_n)), open_n, open_nexts, head)

    return merge


def count_phrases(rows: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words (lang, word, n), and of phrases of two and three words (lang, w1, w2, w3, f).

    Phrases found less than ``min_count`` times are left out.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = saved(
        rows.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words"
    )
    total = words.agg(F.sum("n")).first()[0] or 0
    # Fewer than SHARES words can have such a share of all words.
    heavy = {(r.lang, r.word): 1 + SPLITS * r.n * SHARES // total for r in words.where(F.col("n") * SHARES > total).collect()}
    stripes = rows.mapInArrow(_stripes(heavy), "lang string, word string, part int, nexts string, counts array<int>")
    keys = ["lang", "word", "part"]
    sorted_stripes = stripes.repartition(tasks, *keys).sortWithinPartitions(*keys)
    found = sorted_stripes.mapInArrow(_merged(min_count), "lang string, w1 string, w2 string, w3 string, f long")
    return words, saved(found.groupBy("lang", "w1", "w2", "w3").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count), "phrases")


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 10, top: int = 2000, subsumed_percent: int = 50
) -> DataFrame:
    """The best phrases of two and three words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts on either side of the
    weakest cut, ``n`` all words of the language; the score is a million times
    a² / (l r), rounded down.  A pair is left out if at least
    ``subsumed_percent`` of its places lie in one frequent phrase of three words.
    A null language is ``und``; null and empty texts have no words; repeated
    rows count each time; an empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("binary").alias("text"))
    words, phrases = count_phrases(rows, min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    joined = F.concat_ws(" ", "w1", "w2", "w3")
    phrases = phrases.select("lang", "w1", "w2", "w3", joined.alias("phrase"), F.col("f").alias("a"))

    threes = phrases.where("w3 is not null")
    ends = F.explode(F.array(F.concat_ws(" ", "w1", "w2"), F.concat_ws(" ", "w2", "w3"))).alias("phrase")
    longest = threes.select("lang", ends, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    pairs = phrases.where("w3 is null").join(longest, ["lang", "phrase"], "left")
    kept = pairs.where(F.coalesce(F.col("longer") * 100 < F.col("a") * subsumed_percent, F.lit(True))).drop("longer").unionByName(threes)

    def cut(k: int, left: Column, right: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    once = F.array(cut(1, F.col("w1"), F.concat_ws(" ", "w2", "w3")))
    twice = F.array(once[0], cut(2, F.concat_ws(" ", "w1", "w2"), F.col("w3")))
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).cast("int")
    cuts = kept.select("lang", "phrase", "a", part.alias("part"), F.inline(F.when(F.col("w3").isNull(), once).otherwise(twice)))
    counts = words.where(F.col("n") >= min_count).select("lang", F.col("word").alias("piece"), F.col("n").alias("f"))
    counts = counts.unionByName(phrases.where("w3 is null").select("lang", F.col("phrase").alias("piece"), F.col("a").alias("f")))
    counts = counts.withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS)))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", "part", F.col("piece").alias(side), F.col("f").alias(count)), ["lang", "part", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    square = (wide["a"] * wide["a"]).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    scored = cuts.withColumn("product", wide["l"] * wide["r"]).withColumn("square", square).withColumn("score", F.expr("square div product"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = weakest.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)))
    # The best of each part first, so that the last step ranks a bounded number of phrases of a language.
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
