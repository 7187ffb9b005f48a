"""Language identification by cross-parsing.

For each language the suffix automaton of some labelled text accepts every
string that occurs in that text.  A document is parsed into the longest
phrases that occur there, one after another; text in the same language needs
the fewest phrases.  All documents of a batch are parsed in step, in blocks of
``BLOCK`` characters, so a long text is as cheap per character as a short one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
SAMPLE_ROWS, SAMPLE_CHARS = 100, 60_000
"""Labelled rows a language is learnt from at most, and characters after which no further row is taken."""

LONG_CHARS, PART_CHARS = 10_000, 1000
"""Longer texts give parts of this length from all over, unless the others leave room for more."""

SLICE_CHARS = 1_500_000
UNDETERMINED = "und"
PAD, GAP, UNKNOWN = 0, 1, 2
"""Codes of block padding, of everything that isn't a letter, and of letters in no labelled text."""

RUN_CHARS, PIECE_CHARS = 500, 64
"""Every fourth run of the labelled text is measured by what the others teach, whole and in short pieces."""

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the automaton that accepts each substring of ``codes`` from state 0."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        state, at = len(moves), last
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = links[at]
        if at >= 0:
            target = moves[at][code]
            if lengths[at] + 1 < lengths[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
                links[target] = copy
                target = copy
            links[state] = target
        last = state
    return moves


def _single_gaps(codes: np.ndarray) -> np.ndarray:
    """Marks all codes but gaps after a gap, so that rows of digits or signs count once."""
    return np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))[:len(codes)]


class Transitions:
    """The transitions of an automaton in a hash table, so that its size doesn't depend on the alphabet.

    A key is the state times the alphabet's width plus the code, all times an odd
    factor.  Keys stand in order, each at the place its upper bits name or a few further on.
    """

    def __init__(self, moves: list[dict[int, int]], width: int):
        step = np.uint64(width * int(FACTOR) % 2**64)
        sizes = np.array([len(m) for m in moves])
        codes = np.fromiter((c for m in moves for c in m), dtype=np.uint64, count=sizes.sum())
        states = np.fromiter((s for m in moves for s in m.values()), dtype=np.uint64, count=sizes.sum())
        keys = np.repeat(np.arange(len(moves), dtype=np.uint64), sizes) * step + codes * FACTOR
        bits = int(4 * len(keys)).bit_length()
        self.shift = np.uint64(64 - bits)
        order = np.argsort(keys)
        homes, ranks = (keys[order] >> self.shift).astype(np.int64), np.arange(len(keys))
        places = ranks + np.maximum.accumulate(homes - ranks)
        self.further = int((places - homes).max(initial=0))
        self.keys = np.full((1 << bits) + self.further + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.states = np.zeros(len(self.keys), dtype=np.uint64)
        self.keys[places], self.states[places] = keys[order], states[order] * step
        self.fresh = np.zeros(width, dtype=np.uint64)
        self.fresh[list(moves[0])] = np.fromiter(moves[0].values(), dtype=np.uint64, count=len(moves[0])) * step

    def phrases(self, grid: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        """Phrases that each column of codes needs; ``hashed`` are the codes times the factor."""
        state, found = np.zeros(grid.shape[1], dtype=np.uint64), np.ones(grid.shape[1], dtype=np.int64)
        for codes, added in zip(grid, hashed):
            key = state + added
            place = (key >> self.shift).astype(np.int64)
            for _ in range(self.further):
                place += self.keys[place] < key
            goes_on = self.keys[place] == key
            state = np.where(goes_on, self.states[place], self.fresh[codes])
            found += ~goes_on
        return found


@dataclass
class LanguageModel:
    """Labelled text per language; workers build the automata from it."""

    samples: dict[str, str]

    def __getstate__(self) -> dict:
        return {"samples": self.samples, "limits": self.limits}

    @cached_property
    def languages(self) -> list[str]:
        return sorted(self.samples)

    @cached_property
    def letter_codes(self) -> np.ndarray:
        """Code of each code point; upper and lower case share one."""
        letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
        folded = [c.lower() for c in letters]
        known = sorted({c.lower() for c in set().union(*self.samples.values()) if c.isalpha()})
        code_of = {letter: code for code, letter in enumerate(known, start=UNKNOWN + 1)}
        codes = np.full(sys.maxunicode + 1, GAP, dtype=np.int32)
        codes[[ord(c) for c in letters]] = [code_of.get(c, UNKNOWN) for c in folded]
        return codes

    @cached_property
    def tables(self) -> list[Transitions]:
        width, out = int(self.letter_codes.max()) + 1, []
        for language in self.languages:
            text = self.letter_codes[[ord(c) for c in self.samples[language]]]
            out.append(Transitions(suffix_automaton(text[_single_gaps(text)].tolist()), width))
        return out

    @cached_property
    def limits(self) -> np.ndarray:
        """For each language a rate of phrases per letter and some phrases more, up to which a text can be in it.

        The rate is halfway between that of the language's own text and that of the
        nearest other language, or of its own text read backwards if there is no other.
        The phrases more are what a short piece of its own text can need above the rate.
        """
        runs = {}
        for language in self.languages:
            text = self.samples[language]
            size = max(1, min(RUN_CHARS, len(text) // 4))
            runs[language] = [text[i:i + size] for i in range(0, len(text), size)]
        rest = LanguageModel({k: " ".join(run for i, run in enumerate(r) if i % 4 != 3) for k, r in runs.items()})
        held = [runs[language][3::4] or runs[language] for language in self.languages]

        def rates(texts: list[str]) -> np.ndarray:
            counts, letters = rest.phrases(texts)
            return np.median(counts / np.maximum(letters, 1)[:, None], axis=0)

        found, out = [rates(texts) for texts in held], np.ones((len(held), 2))
        for k, texts in enumerate(held):
            others = [rate[k] for i, rate in enumerate(found) if i != k] or [rates([t[::-1] for t in texts])[k]]
            out[k, 0] = (found[k][k] + max(min(others), found[k][k])) / 2
            counts, letters = rest.phrases([t[i:i + PIECE_CHARS] for t in texts for i in range(0, len(t), PIECE_CHARS)])
            out[k, 1] = max(1, np.quantile(counts[:, k] - out[k, 0] * letters, 0.99))
        return out

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text (not empty) needs in each language, and its letters."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = self.letter_codes[points]
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        letters = np.add.reduceat((codes > GAP).astype(np.int64), starts)
        kept = _single_gaps(codes)
        kept[starts] = True
        codes, lengths = codes[kept], np.add.reduceat(kept.astype(np.int64), starts)
        blocks = -(-lengths // BLOCK)
        first = np.cumsum(blocks) - blocks
        starts = np.cumsum(lengths) - lengths
        grid = np.full(int(blocks.sum()) * BLOCK, PAD, dtype=np.int32)
        grid[np.arange(len(codes)) + np.repeat(first * BLOCK - starts, lengths)] = codes
        grid = np.ascontiguousarray(grid.reshape(-1, BLOCK).T)
        hashed = grid.astype(np.uint64) * FACTOR
        counts = np.empty((len(texts), len(self.languages)), dtype=np.int64)
        for k, table in enumerate(self.tables):
            counts[:, k] = np.add.reduceat(table.phrases(grid, hashed), first)
        # Each place of padding counted as a phrase.
        counts -= (blocks * BLOCK - lengths)[:, None]
        return counts, letters


def _spread(text: Column, room: Column) -> Column:
    """The whole text if there is room, else parts at even distances from its first character to its last."""
    parts = F.greatest(F.floor(room / PART_CHARS), F.lit(2))
    step = (F.length(text) - PART_CHARS) / (parts - 1)
    taken = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: F.substring(text, F.floor(k * step).cast("int") + 1, F.lit(PART_CHARS)))
    return F.when(F.length(text) <= room, text).otherwise(F.array_join(taken, " "))


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id") -> LanguageModel:
    """Learn from about ``SAMPLE_CHARS`` characters per language, in whole texts by a hashed order of ``order``."""
    every = Window.partitionBy("language")
    hashed = every.orderBy("rank", "text")
    size, is_long = F.length("text"), F.length("text") > LONG_CHARS
    short = F.coalesce(F.sum(F.when(~is_long, size)).over(every), F.lit(0))
    room = F.greatest(F.lit(LONG_CHARS), (SAMPLE_CHARS - short) / F.greatest(F.count_if(is_long).over(every), F.lit(1)))
    rows = (
        labelled.where(F.col(language).isNotNull() & (F.length(F.trim(text)) > 0))
        .select(F.col(language).alias("language"), F.xxhash64(order).alias("rank"), F.col(text).alias("text"))
        .withColumn("place", F.row_number().over(hashed)).where(F.col("place") <= SAMPLE_ROWS)
        .withColumn("room", room).withColumn("text", _spread(F.col("text"), F.col("room")))
        .withColumn("before", F.sum(F.length("text")).over(every.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.coalesce("before", F.lit(0)) < SAMPLE_CHARS)
    )
    samples: dict[str, list[str]] = {}
    for row in rows.orderBy("language", "place").select("language", "text").collect():
        samples.setdefault(row.language, []).append(row.text)
    return LanguageModel({name: " " + " ".join(texts) for name, texts in samples.items()})


def _predicted(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            best, score, rate = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts))
            known = np.zeros(len(texts), dtype=bool)
            some, size = [], 0
            for i, text in enumerate([*texts, None]):
                if some and (text is None or size + len(text) > SLICE_CHARS):
                    counts, letters = model.value.phrases([texts[k] for k in some])
                    least = counts.min(axis=1)
                    sure = 1 / np.exp2(np.maximum(least[:, None] - counts, -60)).sum(axis=1)
                    for k, won, p, phrases, n in zip(some, counts.argmin(axis=1), sure, least, letters):
                        if n:
                            best[k], score[k], rate[k] = languages[won], p, min(1, phrases / n)
                            known[k] = phrases <= model.value.limits[won] @ (n, 1)
                    some, size = [], 0
                if text and languages:
                    some.append(i)
                    size += len(text)
            columns = [*batch.columns[1:], pa.array(best), pa.array(score), pa.array(rate), pa.array(known)]
            yield pa.record_batch(columns, names=[*batch.schema.names[1:], "lang_pred", "score", "phrase_rate", "known_language"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred``, ``score``, ``phrase_rate`` and ``known_language``.

    ``score`` is the share of the winner when each further phrase halves a
    language's odds.  ``phrase_rate`` is the winner's phrases per letter: low
    for its own language, near 1 for text in none of the known ones.  ``known_language`` says whether the
    phrases stay within the winner's ``limits``; text in a language without labels doesn't.  A text
    that is null, empty or without a letter is ``und`` with score 0 and rate 1, as is
    every text if nothing was labelled.  Ties go to the first language by name.
    """
    rows = docs.select(F.col(text).alias("_text"), *keep)
    names = rows.columns[1:]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_predicted(shared), f"{kept}, lang_pred string, score double, phrase_rate double, known_language boolean")
