"""Best-fit packing of token sequences by a grouping genetic algorithm.

A candidate solution is a set of bins. A child takes the fullest bins of one
parent whole, adds those bins of the other that share no piece with them, and
puts the displaced pieces where they fit best. Pieces are dealt to districts
of bounded size; several islands evolve each district side by side, and after
each epoch every island also receives its neighbour's best solution.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbars.llm.storage import stored, table

CAPACITY = 4096
END_ID = 1
DISTRICT = 8192          # pieces of a district on average
ISLANDS, EPOCHS = 3, 2
POPULATION, GENERATIONS = 4, 4
CACHED = 1_000_000       # words that a task remembers before it starts anew

#: Plain words without the punctuation after them, and all else between spaces.
#: Tokenizers that split letters from punctuation give the same ids for these
#: parts as for the whole text.
PARTS = re.compile(r"[a-zß-öø-ÿ]++(?=[.,!?]*+(?:[ \n]|\Z))|[^ \t\n\r\x0b\x0c]++")
PLAIN = re.compile(r"[a-zß-öø-ÿ]+")


class WordTokens:
    """Token ids of texts, word by word, for tokenizers that drop white space
    and case and mark the ends of words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.seen: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Plain words are encoded together and told apart by their ends."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        other = list(words.difference(plain))
        for k in range(0, len(plain), 500):
            part = plain[k:k + 500]
            ids = self._encode([" ".join(part)])[0]
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):
                other += part
                continue
            raw, at = ids.tobytes(), (4 * ends).tolist()
            self.seen.update(zip(part, (raw[a:b] for a, b in zip([0, *at], at, strict=False)), strict=True))
        for k in range(0, len(other), 5000):
            part = other[k:k + 5000]
            self.seen.update(zip(part, (x.tobytes() for x in self._encode(part)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Special tokens are told by their case, so such texts keep it.
        split = [PARTS.findall(x if "<|" in x else x.encode().lower().decode()) for x in texts]
        if len(self.seen) > CACHED:
            self.seen.clear()
        self._learn(set().union(*split).difference(self.seen))
        return [b"".join(map(self.seen.__getitem__, ws)) for ws in split]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize each row's ``text``, end it with ``END_ID`` and cut what is
    longer than ``capacity``.

    One row per piece: the other columns of ``docs``, ``piece`` (from 0),
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``. NULL and
    empty texts have one piece, the end id alone.
    """
    rest = [c for c in docs.columns if c not in {"text", "piece", "start", "length", "ids_crc32", "ids"}]
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_tokens(tokenizer_file)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                row, piece, ids = [], [], []
                for k, found in enumerate(model.encode([x or "" for x in batch.column(len(rest)).to_pylist()])):
                    found += end
                    for p in range(0, len(found), 4 * capacity):
                        row.append(k)
                        piece.append(p // (4 * capacity))
                        ids.append(found[p:p + 4 * capacity])
                lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                out = [c.take(pa.array(row, pa.int64())) for c in batch.columns[:-1]]
                out += [pa.array(piece, pa.int32()), pa.array(np.array(piece, np.int64) * capacity), pa.array(lengths),
                        pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                if with_ids:
                    at = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                    flat = pa.Array.from_buffers(pa.int32(), int(at[-1]), [None, pa.py_buffer(b"".join(ids))])
                    out.append(pa.ListArray.from_arrays(pa.array(at), flat))
                yield pa.RecordBatch.from_arrays(out, names=names)

    names = [*rest, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]
    fields += ["piece int, start long, length long, ids_crc32 long", *(["ids array<int>"] if with_ids else [])]
    return docs.select(*rest, "text").mapInArrow(cut, ", ".join(fields))


class Bins:
    """Open bins by free space, to find the tightest that still fits."""

    def __init__(self, capacity: int):
        self.capacity, self.open, self.mask = capacity, [[] for _ in range(capacity + 1)], 0
        self.bins: list[list[int]] = []

    def add(self, items: list[int], used: int) -> None:
        self._offer(len(self.bins), self.capacity - used)
        self.bins.append(items)

    def _offer(self, bin_: int, free: int) -> None:
        self.open[free].append(bin_)
        self.mask |= 1 << free

    def place(self, item: int, length: int) -> None:
        fits = self.mask >> length
        if not fits:
            self.add([item], length)
            return
        free = length + (fits & -fits).bit_length() - 1
        bin_ = self.open[free].pop()
        if not self.open[free]:
            self.mask ^= 1 << free
        self.bins[bin_].append(item)
        self._offer(bin_, free - length)


def best_fit(lengths: np.ndarray, capacity: int, kept: list[list[int]] = (), order: np.ndarray | None = None) -> list[list[int]]:
    """Bins ``kept`` as they are, then all other pieces by best fit, the
    longest first or in ``order``."""
    out, free = Bins(capacity), np.ones(len(lengths), bool)
    for items in kept:
        out.add(list(items), int(lengths[items].sum()))
        free[items] = False
    order = np.argsort(-lengths, kind="stable") if order is None else order
    left = order[free[order]]
    for item, length in zip(left.tolist(), lengths[left].tolist(), strict=True):
        out.place(item, length)
    return out.bins


def fitness(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones (smaller is better)."""
    fill = np.array([lengths[b].sum() for b in bins]) / capacity
    return len(bins), -float((fill ** 2).sum())


def crossed(one: list[list[int]], other: list[list[int]], lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """A child of two solutions: well-filled bins of ``one`` are injected whole,
    then those of ``other`` that hold none of their pieces."""
    def fullest_first(bins: list[list[int]]) -> list[int]:
        fill = np.array([lengths[b].sum() for b in bins]) + rng.random(len(bins))
        return np.argsort(-fill).tolist()

    taken, kept = np.zeros(len(lengths), bool), []
    ranked = fullest_first(one)
    for k in ranked[:int(len(ranked) * rng.uniform(0.3, 0.7))]:
        kept.append(one[k])
        taken[one[k]] = True
    ranked = fullest_first(other)
    for k in ranked[:int(len(ranked) * 0.9)]:
        if not taken[other[k]].any():
            kept.append(other[k])
            taken[other[k]] = True
    return best_fit(lengths, capacity, kept)


def evolved(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """Bin number of each piece after one epoch, from solutions to start with."""
    least = -(-int(lengths.sum()) // capacity)
    rng = np.random.default_rng(seed)
    people = []
    for bin_of in elites:
        order = np.argsort(bin_of, kind="stable")
        people.append([x.tolist() for x in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1)])
    if not people:
        people.append(best_fit(lengths, capacity))
    if min(len(p) for p in people) > least:
        while len(people) < POPULATION:
            order = np.argsort(-lengths * rng.uniform(0.8, 1.0, len(lengths)), kind="stable")
            people.append(best_fit(lengths, capacity, order=order))
        ranked = sorted(((fitness(p, lengths, capacity), k, p) for k, p in enumerate(people)), key=lambda x: x[:2])
        for step in range(GENERATIONS * POPULATION):
            if ranked[0][0][0] <= least:
                break
            a, b = rng.choice(len(ranked), 2, replace=False)
            child = crossed(ranked[min(a, b)][2], ranked[max(a, b)][2], lengths, capacity, rng)
            ranked.append((fitness(child, lengths, capacity), POPULATION + step, child))
            ranked = sorted(ranked, key=lambda x: x[:2])[:POPULATION]
        people = [x[2] for x in ranked]
    best = min(people, key=lambda p: fitness(p, lengths, capacity))
    out = np.empty(len(lengths), np.int64)
    for k, items in enumerate(best):
        out[items] = k
    return out


def _epoch(epoch: int, capacity: int):
    """One epoch of one island over one district."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key", ignore_index=True)
        elites = [np.array(x) for x in zip(*pdf["_bins"], strict=True)]
        seed = int(pdf["_district"][0]) * 1000 + int(pdf["_island"][0]) * 10 + epoch
        bins = evolved(pdf["_length"].to_numpy(), elites, capacity, seed)
        return pdf.drop(columns="_bins").assign(_bin=bins, _count=bins.max() + 1)
    return run


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence of at most
    ``capacity`` tokens and its place there, without gaps.

    Lengths are 1 to ``capacity``. Equal rows are packed one by one; an empty
    table stays empty; columns of the two names are replaced.
    """
    names = [c for c in pieces.columns if c not in {"sequence_id", "offset"}]
    rows = stored(pieces.select(*names).withColumn("_key", F.monotonically_increasing_id()), "pieces")
    loose = rows.filter(F.col(length) < capacity)
    districts = max(1, -(-loose.count() // DISTRICT))
    loose = loose.select("_key", F.col(length).cast("long").alias("_length"), F.pmod(F.xxhash64("_key"), F.lit(districts)).alias("_district"))
    state = (loose.withColumn("_island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
             .withColumn("_bins", F.array().cast("array<long>")))
    schema = "_key long, _length long, _district long, _island int, _bin long, _count long"
    for epoch in range(EPOCHS):
        best = stored(state.groupBy("_district", "_island").applyInPandas(_epoch(epoch, capacity), schema), "packing")
        # Each island gets its own best solution and its neighbour's.
        ways = F.explode(F.array(F.col("_island"), F.pmod(F.col("_island") + 1, F.lit(ISLANDS)).cast("int")))
        state = (best.withColumn("_to", ways).groupBy("_key", "_length", "_district", F.col("_to").alias("_island"))
                 .agg(F.array_sort(F.collect_list(F.struct("_island", "_bin"))).alias("_all"))
                 .select("_key", "_length", "_district", "_island", F.col("_all._bin").alias("_bins")))
    winner = best.groupBy("_district").agg(F.min(F.struct("_count", "_island")).alias("_w"))
    won = best.join(winner, "_district").filter("_island = _w._island")
    won = won.select("_key", "_length", (F.col("_bin") * districts + F.col("_district")).alias("sequence_id"))
    # A sequence holds at most ``capacity`` pieces.
    inside = W.partitionBy("sequence_id").orderBy("_key").rowsBetween(W.unboundedPreceding, -1)
    won = won.select("_key", "sequence_id", F.coalesce(F.sum("_length").over(inside), F.lit(0)).alias("offset"))
    full = rows.filter(F.col(length) >= capacity).select("_key", (-1 - F.col("_key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rows.join(won.unionByName(full), "_key").select(*names, "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Training sequences of the corpus: where each document's tokens go."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, path, with_ids=False))
