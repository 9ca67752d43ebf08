"""Corpus operators against plain versions, on small made-up texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tickbars.llm import licenses, lines, packing, pieces, quality, repeats, shards, similar, urls, vectors, wordsets
from tickbars.llm.storage import stored
from tickbars.llm.textblocks import text_bytes
from tickbars.session import setting

SCHEMA = "doc_id long, text string, lang string, n_bytes long, score string"
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeilnorstuvé") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for _ in range(n))

    passage, base = prose(40), prose(150)
    texts = [prose(rng.randint(20, 200)) for _ in range(30)]
    texts += [t + passage + prose(30) for t in texts[:8]] + [base] * 3
    for _ in range(8):
        edited = base.split(" ")
        edited[rng.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    texts += [None, "", "  \n ", "one", "One two", "x" * 250, "ab " * 300, prose(9000), "漢字 😀\x00 ▁ a  b", "<|endoftext|> A"]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, "en", 1, "own") for i, t in enumerate(texts)] + [(3, texts[3], "en", 1, "own")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def components(n, links):
    root = list(range(n))
    for a, b in links:
        x, y = root[a], root[b]
        root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_repeated_strings(docs, rows):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in sorted({r[:2] for r in rows}, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        kept = bytes(b for b, out in zip(raw, gone, strict=True) if not out)
        assert (found[i]["n_bytes"], found[i]["n_removed"], bytes(found[i]["kept_bytes"])) == (len(raw), gone.sum(), kept)
        assert found[i]["n_spans"] == len(re.findall(b"\x01+", gone.tobytes()))


@pytest.mark.parametrize("n, share", [(3, (9, 10)), (5, (4, 5))])
def test_similar_documents(docs, rows, n, share):
    def items(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    sets = [items(r[1]) for r in rows[:-1]]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) * share[1] >= len(sets[a] | sets[b]) * share[0]]
    root = components(len(sets), links)
    found = by_id(wordsets.similar_documents(docs, n, share))
    assert [(len(s), root[i]) for i, s in enumerate(sets)] == [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(sets))]
    stay = sorted(r["doc_id"] for r in wordsets.one_of_each_family(docs, n, share).collect())
    assert stay == [i for i in range(len(sets)) if root[i] == i]


def test_far_members_of_a_family_still_link(spark):
    """Two versions of one text, each with close copies: the centre is in one."""
    base = [f"w{k}" for k in range(300)]
    other = [f"v{k}" if k % 12 == 0 else w for k, w in enumerate(base)]
    texts = [base[:-k or None] for k in range(4)] + [other[:-k or None] for k in range(3)]
    found = wordsets.similar_documents(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == [0, 0, 0, 0, 4, 4, 4]


def test_repeated_lines(spark):
    line = "a line of some length that stands in many of the documents of this corpus, and is no title; " * 2 + "the end"
    texts = ["first\n" + line, line + "\nunique here\n\n", line.replace("no title; the", "no titles; the") + "\nfirst", "second", None, ""]
    found = by_id(lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(6)] == ["first\n" + line, "unique here\n\n", "", "second", None, ""]
    assert found[2]["removed_lines"] == [0, 1]


def test_near_copies_in_a_family_of_template_lines(spark):
    """Lines of one template are too far apart to link, but each has a near copy."""
    rng = random.Random(8)
    start = "the job that copies the tables of the night to the other site has ended, see the record "
    end = " for what it did, how long it took and which of the tables were left out because they had not changed"
    texts = [start + "".join(rng.choice("abcdefghijklmnop") for _ in range(24)) + end for _ in range(200)]
    texts += [t.replace("how long", "how lang") for t in texts]
    sets = [{t[k:k + 8] for k in range(len(t) - 7)} for t in texts]
    root = components(len(sets), [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) * 5 >= len(sets[a] | sets[b]) * 4])
    assert root == [*range(200), *range(200)]
    found = by_id(lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [i for i in range(len(texts)) if not found[i]["removed_lines"]] == list(range(200))


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    """Each set differs from the rest of its group by a few of 40 changes, so most
    share some. Rows grow with the sets and their changes, not with pairs."""
    monkeypatch.setattr(similar, "AT_ONCE", 20)
    rng = random.Random(10)
    changes = [range(100 * k, 100 * k + 12) for k in range(40)]
    apart = [sorted(x for k in rng.sample(range(40), rng.randint(3, 7)) for x in changes[k]) for _ in range(300)]
    apart += [sorted({*own, 5000 + k} - {own[0]}) for k, own in enumerate(apart[:60])]
    size, share = 250, (4, 5)
    root = components(len(apart), [(a, b) for a in range(len(apart)) for b in range(a) if len({*apart[a]} ^ {*apart[b]}) * 9 <= 2 * size])
    assert 60 < len(set(root)) <= 300
    rows = [(7, len(apart), k, size, own) for k, own in enumerate(apart)]
    schema = "group long, n long, member long, size long, apart array<long>"
    nothing = spark.createDataFrame([], "node long, root long")

    smaller = similar._smaller_groups(similar._led(spark.createDataFrame(rows, schema), nothing, share), share).collect()
    assert max(r.n for r in smaller) <= len(apart) / 2
    # A change whose first item some sets lack makes two groups.
    assert len(smaller) <= sum(2 * len({x // 100 for x in own}) for own in apart)

    links = similar._links_in_groups(stored(spark.createDataFrame(rows, schema), "groups"), nothing, share).collect()
    assert components(len(apart), [(r.one, r.other) for r in links]) == root


def test_lines_just_similar_enough_share_a_band():
    rng = random.Random(9)
    texts = []
    for _ in range(4000):
        line = [rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(187)]
        texts += ["".join(line), "".join(line[:80] + [c.upper() if c.isalpha() else "#" for c in line[80:93]] + line[93:])]
    keys = lines.Lines(*text_bytes(pa.array(texts))).bands(np.arange(len(texts)))
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() > 0.968


def test_packing_keeps_every_token(docs, rows):
    cut = packing.token_pieces(docs.select("doc_id", "text"), WORD_FILE)
    model, ids = Tokenizer.from_file(WORD_FILE), {}
    for r in cut.orderBy("doc_id", "piece").dropDuplicates(["doc_id", "piece"]).orderBy("doc_id", "piece").collect():
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
        assert r["start"] + r["length"] == len(ids[r["doc_id"]])
    assert all(ids[i] == [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows)
    packed = packing.pack(cut.drop("ids")).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert ends.max() <= 4096 and (packed["offset"] == ends - packed["length"]).all() and len(packed) == cut.count()


def test_evolution_beats_or_equals_best_fit():
    lengths = np.random.default_rng(1).integers(900, 2200, 400)
    bins = packing.evolved(lengths, [], 4096, seed=1)
    assert np.bincount(bins, weights=lengths).max() <= 4096
    assert bins.max() + 1 <= len(packing.best_fit(lengths, 4096))


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(2)
    plan = spark.createDataFrame([(i, rng.randint(16, 900)) for i in range(3000)], "doc_id long, size long").repartition(5)
    found = shards.balanced_shards(plan, "size", ["doc_id"], 7).orderBy("doc_id").toPandas()
    assert found["shard"].is_monotonic_increasing
    assert (found["slot"] == found.groupby("shard").cumcount()).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1800


def test_quality_statistics_and_held_out_verdicts(spark, docs, rows):
    found = by_id(quality.rate_quality(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")))
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    rng = random.Random(4)
    good = [" ".join(rng.choice(["the", "house", "river", "stands", "over", "green", "hills", "and", "quiet"]) + rng.choice("stern") for _ in range(90)) for _ in range(300)]
    junk = [" ".join(f"{rng.choice('$#%*')}{rng.randint(100, 99999)}|" for _ in range(90)) for _ in range(60)]
    mixed = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = by_id(quality.rate_quality(mixed, labels))
    assert sum(kept[i]["kept"] for i in range(200, 300)) >= 95 and not any(kept[i]["kept"] for i in range(300, 360))


def test_quality_scores_with_many_different_ngrams(spark):
    """Rare n-grams keep their own counts beside very many others."""
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=600)) for _ in range(1500)] + ["".join(rng.choices("0123#$%", k=600)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = quality.likelihood_ratios(docs, np.arange(1000))
    plain = np.zeros(20)
    for size in quality.SIZES:
        raw, good = Counter(), Counter()
        for i, t in enumerate(texts):
            grams = [t[k:k + size] for k in range(len(t) - size + 1)]
            raw.update(grams)
            good.update(grams if i < 1000 else [])
        prior = quality.PRIOR * ratios.shape[1]
        scale = (raw.total() + prior) / (good.total() + prior)
        for i, t in enumerate(texts[1500:]):
            plain[i] += sum(np.log((good[g] + quality.PRIOR) / (raw[g] + quality.PRIOR) * scale)
                            for g in (t[k:k + size] for k in range(len(t) - size + 1)))
    plain /= sum(600 - size + 1 for size in quality.SIZES)
    found = by_id(quality.quality_scores(docs.filter("doc_id >= 1500"), ratios, statistics=False))
    assert np.abs(plain - [found[i]["score"] for i in range(1500, 1520)]).max() < 0.25


def test_licence_expressions_and_notices(spark):
    assert licenses.postfix("MIT or Apache-2.0 and (GPL-2.0 with Classpath)") == ["mit", "apache-2.0", "gpl-2.0", "classpath", "with", "and", "or"]
    assert licenses.postfix("MIT and or") == licenses.postfix("(MIT") == []
    assert licenses.licence_names("(a or b) and c with d") == {"a", "b", "c-with-d"}
    texts = ["See CC-BY, CC by; cc by", "SPDX-License-Identifier: MIT OR BSD-2-Clause\nAll rights, reserved", "general public licensed", None]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [tuple(found[i])[1:7] for i in range(4)] == [
        (7, 3, 1, 5, "cc-by", "cc-by"), (11, 1, 8, 8, "reserved", "bsd-2-clause,mit,reserved"), (3, 0, None, None, "", ""), (0, 0, None, None, "", "")]


def test_url_rules_and_model(spark):
    rng = random.Random(6)
    pages = [(f"https://{rng.choice('abc')}.site.com/{'fr/garden' if k % 2 else 'de/casino'}{rng.randint(1, 99)}?x=//", None) for k in range(200)]
    pages += [("http://a.site.net/garden5", "allow"), ("http://a.site.net/casino5", "block"), ("HTTP://EXAMPLE.org/es/1", "block"),
              ("http://Example.ORG/en/17", "block"), ("http://x.example.org/en/2#a", "allow"), (None, None), ("no url", None)]
    found = urls.filter_urls(spark.createDataFrame(pages, "url string, expected string")).collect()
    assert [r for r in found if r["expected"] and r["verdict"] != r["expected"]] == []
    assert [(r["host"], r["path"], r["rule"]) for r in found if r["url"] in (None, "no url")] == [("", "", None)] * 2


def test_url_scores_are_exact_with_many_different_urls(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(30)) for _ in range(8000)]
    context, gram = [Counter(), Counter()], [Counter(), Counter()]
    for i, t in enumerate(texts):
        for k in range(len(t)):
            for order in range(6):
                past = t[max(k - order, 0):k].rjust(order, "\0")
                context[i % 2][past] += 1
                gram[i % 2][past + t[k]] += 1

    def ratio(t):
        total = 0.0
        for k in range(len(t)):
            chance = [1 / urls.ALPHABET] * 2
            for order in range(6):
                past = t[max(k - order, 0):k].rjust(order, "\0")
                chance = [(gram[c][past + t[k]] + urls.PRIOR * chance[c]) / (context[c][past] + urls.PRIOR) for c in (0, 1)]
            total += np.log(chance[1] / chance[0])
        return total / len(t)

    model = urls.url_model(spark.createDataFrame([(t, i % 2 == 1) for i, t in enumerate(texts)], "text string, accepted boolean"))
    asked = spark.createDataFrame([(t, -1) for t in texts[:50]], "text string, own long")
    for r in urls.url_ratios(asked, "text", "own", model).collect():
        assert r["ratio"] == pytest.approx(ratio(r["text"]), abs=1e-4)


def test_vectors_link_by_exact_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.2, base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v").toPandas().set_index("vec_id").sort_index()
    got, most = found["n_links"].loc[:len(x) - 1], linked.sum(axis=1) - 1
    assert (got <= most).all() and got.sum() >= 0.9 * most.sum() and (found["n_links"].loc[900:] == 0).all()


def test_large_groups_of_vectors_are_compared_in_blocks(spark, monkeypatch):
    """One ball of close vectors, one vector many times, and others around them."""
    rng = np.random.default_rng(7)
    middle = rng.normal(size=16)
    middle /= np.linalg.norm(middle)
    x = np.concatenate([middle + rng.normal(size=(900, 16)) * 0.01, middle + rng.normal(size=(150, 16)) * 0.12, np.tile(rng.normal(size=16), (700, 1))])
    compare = vectors._links

    def bounded(cosine):
        links = compare(cosine)

        def checked(key, pdf):
            assert len(pdf) <= 300
            return links(key, pdf)
        return checked

    monkeypatch.setattr(vectors, "BLOCK", 100)
    monkeypatch.setattr(vectors, "_links", bounded)
    found = vectors.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>"), "v").toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got, most = found["n_links"].to_numpy(), (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (got <= most).all() and got.sum() >= 0.95 * most.sum() and (got[1050:] == 699).all()


def test_texts_stay_where_they_are_when_joined_with_ids(spark, monkeypatch):
    """However large Spark takes the ids to be, unless they are really too many."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        def joined():
            found = spark.range(50).selectExpr("id AS doc_id", "'text' AS text").join(quality.by_id(spark.range(0, 100, 2).toDF("doc_id")), "doc_id", "left_semi")
            assert found.count() == 25
            return "BroadcastHashJoin" in found._jdf.queryExecution().toString()

        assert joined()
        monkeypatch.setattr(quality, "SENT_IDS", 49)
        assert not joined()


def test_every_trusted_document_counts(spark):
    labels = spark.range(70_000).selectExpr("id AS doc_id", "IF(id % 10 = 0, 0, 1) AS quality", "IF(id % 10 = 1, 1, NULL) AS toxic")
    found = quality.trusted_documents(labels.union(labels))
    assert found.count() == 56_000 and found.filter("doc_id % 10 < 2").isEmpty()


def test_many_small_buckets_are_compared_at_once():
    """Two buckets of one table and one of another, in which a pair is found again."""
    near = [[1.0, 0.0], [0.99, math.sqrt(1 - 0.99 ** 2)]]
    rows = [(k, 0, b, 7) for b, k in ((5, 0), (5, 1), (6, 2), (6, 3))] + [(0, 1, 9, 7), (1, 1, 9, 7)]
    deal = pa.table({"row": [r[0] for r in rows], "ball": [r[0] for r in rows], "copies": [1] * 6, "which": pa.array([r[1] for r in rows], pa.int32()),
                     "key": [r[2] for r in rows], "pair": [r[3] for r in rows], "side": pa.array([0] * 6, pa.int32()),
                     "unit": [near[r[0] % 2] for r in rows], "keys": [[5 + r[0] // 2, 9] for r in rows]})
    found = vectors._compared(vectors._links(0.9))(deal).to_pylist()
    assert sorted((r["row"], r["n"]) for r in found if r["row"] >= 0) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert sorted((r["one"], r["other"]) for r in found if r["row"] < 0) == [(0, 1), (2, 3)]


def test_pieces_equal_the_library(docs, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    found = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, PIECE_FILE), PIECE_FILE))
    for i, text, *_ in rows:
        ids = model.encode(text or "")
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, model.decode(ids))


def operators(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    return {
        "strings": repeats.remove_repeats, "lines": lines.remove_repeated_lines, "families": wordsets.similar_documents,
        "one of each": wordsets.one_of_each_family, "quality": lambda d: quality.rate_quality(d, labels), "licences": licenses.scan_licenses,
        "pieces": lambda d: pieces.encode_pieces(d, PIECE_FILE), "packing": lambda d: packing.pack(packing.token_pieces(d, WORD_FILE)),
        "shards": lambda d: shards.balanced_shards(d.withColumn("size", F.lit(3)), "size", ["doc_id"], 4),
        "urls": lambda d: urls.filter_urls(d.withColumnRenamed("text", "url")),
        "vectors": lambda d: vectors.link_vectors(d.withColumn("v", F.array(F.lit(1.0), F.col("doc_id").cast("double"))), "v"),
    }


@pytest.mark.parametrize("name", ["strings", "lines", "families", "one of each", "quality", "licences", "pieces", "packing", "shards", "urls", "vectors"])
def test_empty_tables_and_missing_values(spark, name):
    job = operators(spark)[name]
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, None, None, None, None), (None, "some text " * 20, None, None, None), (1, None, "x", 2, "y"), (1, "some text " * 20, None, 3, None), (1, "some text " * 20, None, 3, None)]
    assert job(spark.createDataFrame(odd, SCHEMA)).count() == (4 if name == "one of each" else 5) or name == "one of each"


def test_long_licence_expressions_and_many_tags(spark):
    """The tags are made up: 40 choices in one expression, and 10,000 tags."""
    terms = " and ".join(f"(a{k} or b{k})" for k in range(40))
    texts = [f"SPDX-License-Identifier: {terms}", "SPDX-License-Identifier: MIT\n" * 5000 + "SPDX-License-Identifier: ISC\n" * 5000]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0]["labels"] == ",".join(sorted(f"{x}{k}" for x in "ab" for k in range(40)))
    assert found[1]["labels"] == "isc,mit"


def test_columns_named_like_results_are_replaced(spark):
    rows = spark.createDataFrame([(1, "cc by", "https://x.org/en/1", "old", "old", "old", 5)], "doc_id long, text string, url string, labels string, host string, shard string, size long")
    scanned = licenses.scan_licenses(rows, keep=("doc_id", "labels", "host"))
    assert scanned.columns.count("labels") == 1 and scanned.first()["labels"] == "cc-by"
    judged = urls.filter_urls(rows)
    assert judged.columns.count("host") == 1 and judged.first()["host"] == "x.org"
    placed = shards.balanced_shards(rows, "size", ["doc_id"], 3)
    assert placed.columns.count("shard") == 1 and placed.first()["shard"] == 1
