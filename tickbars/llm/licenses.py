"""Licence labels of documents.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over a document's words. What follows a tag is a licence expression; a
shunting-yard parser turns it into postfix order, which is then evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.storage import table
from tickbars.llm.textblocks import LOWER, blocks, text_bytes

#: Phrases whose places are counted, with the label each one gives.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further phrases that give a label, with how sure they are.
PHRASES = {
    "apache license": ("apache", 0.9), "mit license": ("mit", 0.9), "mozilla public license": ("mpl", 0.9),
    "bsd license": ("bsd", 0.9), "cc by nc": ("cc-by-nc", 0.9), "cc by sa": ("cc-by-sa", 0.9), "cc0": ("cc0", 0.8),
    "creative commons attribution": ("cc-by", 0.9), "lesser general public license": ("lgpl", 0.9),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "public domain": ("public-domain", 0.5),
}
NOTICE_SURENESS = {"cc-by": 0.8, "gpl": 0.9, "reserved": 0.6}
TAG = "spdx license identifier"
TAG_TEXT = re.compile(r"spdx-license-identifier:[ \t]*([^\n\r]*)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

COLUMNS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double")


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; [] if it isn't well formed."""
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[a-z0-9.+\-:]+", expression.lower()):
        if token in PRECEDENCE:
            if operand_next:
                return []
            while held and held[-1] != "(" and PRECEDENCE[held[-1]] >= PRECEDENCE[token]:
                out.append(held.pop())
            held.append(token)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return []
            held.append(token)
        elif token == ")":
            if operand_next:
                return []
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held:
                return []
            held.pop()
        else:
            if not operand_next:
                break  # a comment follows the expression
            out.append(token)
            operand_next = False
    if operand_next or "(" in held:
        return []
    return out + held[::-1]


def licence_names(expression: str) -> set[str]:
    """All licences that an expression names, whatever the choice among them;
    ``with`` adds an exception to a licence, and takes one exception only."""
    stack: list[set[str]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            stack.append({token})
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if len(right) > 1:
                return set()
            stack.append({f"{x}-with-{y}" for x in left for y in right})
        else:
            small, large = sorted((left, right), key=len)
            large |= small
            stack.append(large)
    return stack[0] if stack else set()


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _word_lines(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Each row's words, lower-cased, with one space before, between and after.
    Bytes stand for themselves; only ASCII matters to the phrases."""
    kept = IS_WORD[data]
    line = np.where(kept, data, np.uint8(32))
    use = kept.copy()
    use[1:] |= kept[:-1]
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(use, out=total[1:])
    text = line[use].tobytes().decode("latin-1")
    at = total[offsets]
    return [f" {text[a:b].strip(' ')} " for a, b in zip(at[:-1], at[1:], strict=True)]


def _scan(automaton: ahocorasick.Automaton, line: str, raw: bytes) -> tuple:
    n_words = line.count(" ") - 1 if len(line) > 2 else 0
    base: set[str] = set()
    labels: dict[str, float] = {}
    n_base, first, last, at, seen, tagged = 0, None, None, 0, 0, False
    for end, phrase in automaton.iter(line):
        start = end - len(phrase) - 1
        if phrase in NOTICES:
            # Ends rise, so starts of equal phrases do too; others may step back.
            word = seen + line.count(" ", at, start) if start >= at else line.count(" ", 0, start)
            if start >= at:
                at, seen = start, word
            n_base += 1
            first = word if first is None else min(first, word)
            last = word if last is None else max(last, word)
            base.add(NOTICES[phrase])
            labels[NOTICES[phrase]] = NOTICE_SURENESS[NOTICES[phrase]]
        if phrase in PHRASES:
            label, sure = PHRASES[phrase]
            labels[label] = max(sure, labels.get(label, 0.0))
        elif phrase == TAG:
            tagged = True
    if tagged:
        for expression in set(TAG_TEXT.findall(raw.decode("latin-1").lower())):
            labels.update(dict.fromkeys(licence_names(expression), 1.0))
    doubt = 1.0
    for label in sorted(labels):
        doubt *= 1 - labels[label]
    return n_words, n_base, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licence findings of each row, beside its ``keep`` columns.

    Words are runs of letters, digits and non-ASCII characters. ``n_base``
    counts the places of the ``NOTICES`` phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (NULL without any).
    ``labels`` adds those of further phrases and of licence expressions;
    ``score`` is the chance that at least one label is right. NULL text reads
    as empty and has no labels; repeated rows each get their own result. Columns
    named like a result are replaced.
    """
    keep = tuple(c for c in keep if c not in NAMES)
    source = docs.select(*keep, F.col(text).alias("_text"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            rows = []
            for i, j in blocks(offsets):
                part = data[offsets[i]:offsets[j]]
                at = offsets[i:j + 1] - offsets[i]
                raw = part.tobytes()
                for k, line in enumerate(_word_lines(LOWER[part], at)):
                    rows.append(_scan(automaton, line, raw[at[k]:at[k + 1]]))
            found = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TYPES, strict=True)] if rows else [pa.array([], t) for t in TYPES]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=[*keep, *NAMES])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(scan, f"{kept}, {COLUMNS}")


NAMES = [c.split()[0] for c in COLUMNS.split(", ")]
TYPES = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in COLUMNS.split(", ")]


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels and their places for every document of the corpus."""
    return scan_licenses(table(spark, tables_dir, "documents"))
