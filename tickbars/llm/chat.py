"""Conversations as token sequences for training, with a loss mask.

Every text is encoded on its own and the marks around it are spliced in as
reserved ids, beyond the vocabulary, so no text can produce one. The template
also has a text form, in which the marks are control strings. Control strings
inside texts get a backslash after their first sign, and those that have
backslashes there get one more, so the text form can be read back exactly.

    system     [SYS]...[/SYS]
    user       [INST]...[/INST]
    assistant  <s>...</s>
    others     [ROLE]name[TEXT]...[/ROLE]
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbars.llm.textblocks import small_batches

#: Each begins with [ or < and has no other, so that no two can overlap.
MARKS = ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/ROLE]"]
AROUND = {"assistant": ("<s>", "</s>"), "user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]")}
OTHERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
ROLE_OF = {before: role for role, (before, _) in AROUND.items()}

_REST = "|".join(re.escape(m[1:]) for m in MARKS)
_PLAIN = re.compile(rf"(?<=[\[<])(?=\\*(?:{_REST}))")
_ESCAPED = re.compile(rf"(?<=[\[<])\\(?=\\*(?:{_REST}))")
_MARK = re.compile("(" + "|".join(map(re.escape, MARKS)) + ")")


def escape(text: str) -> str:
    """The text without control strings."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub("", text)


class Coder:
    """A lossless tokenizer with the template's marks as further ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.first = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ids = {m: self.first + i for i, m in enumerate(MARKS)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text form of ids."""
        marks = np.flatnonzero(ids >= self.first)
        parts = np.split(ids, np.unique(np.r_[marks, marks + 1]))
        texts = self.tokenizer.decode_batch([p.tolist() if len(p) and p[0] < self.first else [] for p in parts], skip_special_tokens=False)
        return "".join(MARKS[p[0] - self.first] if len(p) and p[0] >= self.first else t for p, t in zip(parts, texts, strict=True))


@lru_cache(maxsize=2)
def coder(path: str) -> Coder:
    """One tokenizer for each worker process and file."""
    return Coder(path)


def _turns(text: str) -> list[dict[str, str]]:
    """Roles and texts from the text form of a conversation."""
    parts = _MARK.split(text)[1:]            # mark, text, mark, text, ...
    turns, at = [], 0
    while at < len(parts):
        if parts[at] == OTHERS[0]:
            turns.append({"role": unescape(parts[at + 1]), "text": unescape(parts[at + 3])})
            at += 6
        else:
            turns.append({"role": ROLE_OF[parts[at]], "text": unescape(parts[at + 1])})
            at += 4
    return turns


def format_conversations(rows: DataFrame, tokenizer_file: str, learn_end: bool = False) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text):
    ``conv_id``, ``ids`` and ``loss_mask``, which is true for the tokens of what
    assistants say, with ``learn_end`` also for the mark that ends it.

    Turns are ordered by turn (NULL first), then by role and tokens; repeated
    rows stay, one after the other. A NULL role or text reads as empty, and rows
    with a NULL conv_id make up one conversation. Other columns are ignored.
    ``tokenizer_file`` must be of a kind that keeps every character.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(tokenizer_file)
        for batch in small_batches(batches):
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            names = [r for r in roles if r not in AROUND]
            encoded = iter(c.encode([escape(x) for x in texts + names]))
            said, named = [next(encoded) for _ in texts], encoded
            ids = []
            for role, text in zip(roles, said, strict=True):
                before, after = AROUND.get(role, OTHERS[::2])
                name = [] if role in AROUND else [*next(named), c.ids[OTHERS[1]]]
                ids.append([c.ids[before], *name, *text, c.ids[after]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32()))], names=["conv_id", "turn", "role", "ids"])

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(tokenizer_file)
        begin, end = (c.ids[m] for m in AROUND["assistant"])
        for batch in batches:
            lists = batch.column(1)
            ids = lists.flatten().to_numpy()
            edge = np.zeros(len(ids) + 1, np.int8)
            edge[1:][ids == begin] += 1
            edge[int(learn_end):][:len(ids)][ids == end] -= 1
            learnt = pa.array(np.cumsum(edge[:-1], dtype=np.int8) > 0)
            offsets = pa.array(np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.ListArray.from_arrays(offsets, learnt)], names=["conv_id", "ids", "loss_mask"])

    empty = F.lit("")
    turns = rows.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    kind, turn = (rows.schema[x].dataType.simpleString() for x in ("conv_id", "turn"))
    encoded = turns.mapInArrow(encode, f"conv_id {kind}, turn {turn}, role string, ids array<int>")
    whole = (encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "ids"))).alias("turns"))
             .select("conv_id", F.flatten("turns.ids").alias("ids")))
    return whole.mapInArrow(mask, f"conv_id {kind}, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What the output of ``format_conversations`` says: ``conv_id``, its text
    form as ``formatted``, the ``turns`` (role, text) read back from that, and
    ``loss_text``, all text under the loss mask."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(tokenizer_file)
        for batch in small_batches(batches, 100):
            texts, learnt = [], []
            for ids, mask in zip(batch.column(1), batch.column(2), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                texts.append(c.decode(ids))
                under = mask & (ids < c.first)
                edges = np.flatnonzero(np.diff(np.r_[False, under, False]))
                learnt.append("".join(unescape(c.decode(ids[a:b])) for a, b in edges.reshape(-1, 2)))
            turns = pa.array([_turns(t) for t in texts], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), turns, pa.array(learnt, pa.string())],
                                             names=["conv_id", "formatted", "turns", "loss_text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "ids", "loss_mask").mapInArrow(
        read, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, loss_text string")


def format_summary(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Formats all conversations and reads them back: the number of turns and
    digests of what was said and of what is learnt, one row per conversation."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(format_conversations(rows, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
