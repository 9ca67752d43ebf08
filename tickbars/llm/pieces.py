"""SentencePiece encoding and decoding for merge-type (BPE) models.

A text is cut where no piece can cross: before each run of word marks, between
letters and most other signs, and around characters that the vocabulary lacks. Within such a chunk, all pieces
found by an Aho-Corasick automaton are tried longest first, a piece being
accepted only if merging it with the one before would give the same two pieces
again; dead ends are remembered in a bitfield and left by stepping back. The
result is the one that merging pairs by rank gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import table
from tickbars.llm.textblocks import small_batches

MARK = "▁"
CACHED = 250_000  # chunks and pairs that a task remembers before it starts anew


class PieceModel:
    """Vocabulary of one model file, with the encoder's lookups."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.rank = {pieces[i]: -model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b""] * size
        for i in plain:
            self.surface[i] = pieces[i].replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces of this model cross words")
        # No piece has these letters beside these signs, so texts can be cut there.
        known = {c for p in self.ids for c in p} - {MARK}
        letters = {c for c in known if c.isalpha()}
        beside = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        touching = {x for a, b in beside for x, y in ((a, b), (b, a)) if y in letters}
        inner = known - {c for c in known if not c.isalnum() and c not in touching}
        letters, inner, known = (f"[{re.escape(''.join(sorted(x)))}]" for x in (letters, inner, known))
        self.chunks = re.compile(f"{MARK}*{letters}++(?!{inner})|{MARK}*{known}+|{MARK}+|.", re.DOTALL)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, bytes] = {}
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.found.add_word(piece, piece)
        self.found.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, until none fits."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging keeps these two pieces apart."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk by backtracking."""
        starting: list[list[str]] = [[] for _ in chunk]
        for end, piece in self.found.iter(chunk):
            starting[end + 1 - len(piece)].append(piece)  # longer ones come later
        dead = 0                       # bit i: no valid pieces end at i or go on from there
        out: list[str] = []
        tried = [len(starting[0])]     # for each place on the way: pieces left to try
        at = 0
        while at < len(chunk):
            options, k = starting[at], tried[-1]
            while k:
                k -= 1
                piece = options[k]
                if not dead >> (at + len(piece)) & 1 and (not out or self.fits(out[-1], piece)):
                    break
            else:
                # Valid pieces up to a place are always the same, so no other way leads on.
                dead |= 1 << at
                tried.pop()
                if not out:
                    raise ValueError(f"no pieces for {chunk!r}")
                at -= len(out.pop())
                continue
            tried[-1] = k
            out.append(piece)
            at += len(piece)
            tried.append(len(starting[at]) if at < len(chunk) else 0)
        return out

    def chunk_ids(self, chunk: str) -> bytes:
        if len(chunk) == 1 and chunk not in self.ids:
            ids = [self.bytes[b] for b in chunk.encode()]
        else:
            ids = [self.ids[p] for p in self.split(chunk)]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        if len(self.seen) >= CACHED:
            self.seen.clear()
        seen, out = self.seen, []
        for chunk in self.chunks.findall(MARK + text.replace(" ", MARK)):
            ids = seen.get(chunk)
            if ids is None:
                ids = seen[chunk] = self.chunk_ids(chunk)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; the space that encoding puts first is taken off."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model for each worker process and file."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the ids of every whole text as ``to`` (array of int), without begin
    and end ids. NULL and empty texts have no ids. A column named ``to`` is
    replaced; repeated rows get equal results."""
    names = [c for c in docs.columns if c != to]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in small_batches(batches):
            found = [model.encode(x or "") for x in batch.column(names.index(text)).to_pylist()]
            at = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(x) // 4 for x in found], out=at[1:])
            ids = pa.Array.from_buffers(pa.int32(), int(at[-1]), [None, pa.py_buffer(b"".join(found))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(at), ids)], names=[*names, to])

    fields = ", ".join(f"`{docs.schema[c].name}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return docs.select(*names).mapInArrow(encode, f"{fields}, `{to}` array<int>")


def decode_pieces(rows: DataFrame, model_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of ``ids`` as ``to``; NULL ids give an empty text. Bytes
    that are no UTF-8 become replacement characters."""
    names = [c for c in rows.columns if c != to]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in small_batches(batches):
            found = batch.column(names.index(ids)).fill_null([])
            at, flat = found.offsets.to_numpy(), found.values.to_numpy()
            text = [model.decode(flat[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=[*names, to])

    fields = ", ".join(f"`{rows.schema[c].name}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.select(*names).mapInArrow(decode, f"{fields}, `{to}` string")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them, by which two encoders can be compared."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, path).select("doc_id", "ids")
    return decode_pieces(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
