"""Periodic runs of words: stretches in which a phrase repeats back to back.

A square is a phrase that follows itself at once. Squares are caught online, at
dyadic scales: each completed block of 2^k words is a catcher that waits for its
words to return 2 * 2^k to 4 * 2^k words later. An appended word completes one
suffix of every length 2^k, which is compared with the two catchers that listen
at this place. Every square holds a completed block in its first half, so none
is missed. Caught squares with the same distance that touch are merged and
extended to both sides, which gives the maximal run.

The words of many documents are appended in one sweep for each scale, as numpy
arrays; a text of n words takes about n log n steps and a few arrays of length n.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.textblocks import MIX, blocks, joined, scramble, text_bytes, word_ids, words

SHORTEST = 12        # words of the shortest run that counts
STEPS = 32           # words compared for all catches at once before each goes on alone
WORDS_AT_ONCE = 50_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _equal_words(one: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words from places x and y on are equal, for each pair."""
    count = np.zeros(len(x), np.int64)
    going = np.arange(len(x))
    for k in range(STEPS):
        going = going[np.maximum(x[going], y[going]) + k < len(one)]
        going = going[one[x[going] + k] == one[y[going] + k]]
        count[going] = k + 1
        if not len(going):
            return count
    for i in going:
        a, b, size = x[i] + STEPS, y[i] + STEPS, STEPS
        while True:
            left, right = one[a:a + size], one[b:b + size]
            shared = min(len(left), len(right))
            differ = np.flatnonzero(left[:shared] != right[:shared])
            count[i] += differ[0] if len(differ) else shared
            if len(differ) or shared < size:
                break
            a, b, size = a + size, b + size, size * 2
    return count


def _catches(suffix: np.ndarray, size: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` words and the distances at which their words
    return. ``suffix`` identifies the words of that number from each place on."""
    rows = -(-len(suffix) // size)
    grid = np.zeros(rows * size, np.uint64)
    grid[:len(suffix)] = suffix
    grid = grid.reshape(rows, size)
    at, distance = [], []
    for back in range(0 if first else 2, 4):
        block, within = np.nonzero(grid[back:] == grid[:max(rows - back, 0), :1])
        far = within + back * size
        real = (far > 0) & (block * size + far < len(suffix))
        at.append(block[real] * size)
        distance.append(far[real])
    return np.concatenate(at), np.concatenate(distance)


def find_runs(ids: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of word identifiers,
    by start, then period; ``longest`` bounds the length of a run."""
    size, suffix = 1, ids
    known: list[np.ndarray] = []
    first = True
    while first or 4 * size <= longest:
        # The shortest square still has to hold a whole block.
        while first and 4 * size - 1 <= (shortest + 1) // 2:
            suffix, size = joined(suffix[:-size], suffix[size:]), size * 2
        if len(suffix) == 0:
            break
        at, distance = _catches(suffix, size, first)
        # Inside a run, its words return at every multiple of the period.
        for runs in known:
            run = np.searchsorted(runs[:, 0], at, side="right") - 1
            start, end, period = runs[run].T
            fresh = (run < 0) | (end < at + distance + size) | (distance % period > 0)
            at, distance = at[fresh], distance[fresh]
        if len(at):
            order = np.lexsort((at, distance))
            at, distance = at[order], distance[order]
            opens = np.r_[True, (np.diff(distance) > 0) | (np.diff(at) != size)]
            begin, period = at[opens], distance[opens]
            end = at[np.r_[opens[1:], True]] + size
            end += _equal_words(ids, end, end + period)
            begin = begin - _equal_words(ids[::-1], len(ids) - begin - period, len(ids) - begin)
            end += period
            whole = end - begin >= np.maximum(shortest, 2 * period)
            if whole.any():
                known.append(_distinct(np.stack([begin, end, period], axis=1)[whole]))
        first = False
        suffix, size = joined(suffix[:-size], suffix[size:]), size * 2
    return _distinct(np.concatenate(known)) if known else np.zeros((0, 3), np.int64)


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs with word numbers in their text, their number before each row, and
    the bytes and row ends of the texts without repeats."""
    starts, ends = words(data, offsets[1:])
    ids = np.concatenate([np.zeros(0, np.uint64)] + [word_ids(data[starts[i]:], starts[i:i + WORDS_AT_ONCE] - starts[i], ends[i:i + WORDS_AT_ONCE] - starts[i])
                                                     for i in range(0, len(starts), WORDS_AT_ONCE)])
    # A word of its own after each text keeps runs inside the texts.
    rows = len(offsets) - 1
    first = np.searchsorted(starts, offsets)
    spaced = np.arange(len(ids)) + np.repeat(np.arange(rows), np.diff(first))
    line = scramble(np.arange(len(ids) + rows, dtype=np.uint64) ^ MIX)
    line[spaced] = ids
    runs = find_runs(line, int(np.diff(first).max(initial=0)), shortest)
    opening = first + np.arange(rows + 1)
    before = np.searchsorted(runs[:, 0], opening)

    covered = np.zeros(len(line) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 1], -1)
    kept = (np.cumsum(covered)[:-1] == 0)[spaced]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[kept]] += 1
    edge[ends[kept]] -= 1
    mask = np.cumsum(edge[:-1], dtype=np.int8) > 0
    out = data.copy()
    follows = kept.copy()
    follows[first[:-1][np.diff(first) > 0]] = False      # a text's first word is always kept
    gap = starts[follows] - 1
    mask[gap], out[gap] = True, 0x20
    sizes = np.r_[0, np.cumsum(mask)]
    numbered = np.stack([runs[:, 0] - np.repeat(opening[:-1], np.diff(before)), runs[:, 1] - runs[:, 0], runs[:, 2]])
    return numbered, before, out[mask], sizes[offsets]


def mark_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs``, the maximal periodic runs of each whole text, and
    ``collapsed``, its words without those that only repeat.

    A run is (start, length, period) in words, numbered from 0: a stretch of at
    least ``shortest`` words and two periods, whose words equal those one period
    later, and that no neighbouring word extends; the period is the smallest.
    Runs are ordered by start, then period. A word is left out of ``collapsed``
    if any run holds it after the run's first period. Words lie between spaces,
    tabs and line breaks, and are joined by one space.

    NULL and empty texts have no runs and an empty ``collapsed``. Repeated rows
    get equal results. Columns named like a result are replaced.
    """
    names = [c for c in docs.columns if c not in {"runs", "collapsed"}]

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(names.index(text)))
            for i, j in blocks(offsets):
                at = offsets[i:j + 1] - offsets[i]
                runs, before, kept, ends = _runs_of_texts(data[offsets[i]:offsets[j]], at, shortest)
                found = pa.StructArray.from_arrays([pa.array(x) for x in runs], fields=list(RUN))
                left = pa.Array.from_buffers(pa.large_string(), j - i, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)])
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, pa.ListArray.from_arrays(before.astype(np.int32), found), left.cast(pa.string())],
                                                 names=[*names, "runs", "collapsed"])

    fields = ", ".join(f"`{docs.schema[c].name}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return docs.select(*names).mapInArrow(mark, f"{fields}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): the number of runs, the
    longest one, and digests of all runs and of the text without repeats."""
    rows = mark_runs(docs.select("doc_id", "text")).drop("text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return rows.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
