"""Repeated passages, dataset manifests and phrases against plain versions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from procura.llm import collocations, manifest, repeated_passages

WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "é") for b in ("ran", "lep", "sod", "x")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def unrepeated(documents):
    """Each document's remaining bytes, with the number of bytes and spans removed."""
    seen, out = set(), []
    for i, text in sorted(documents, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        out.append((i, len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), spans))
    return out


def test_repeated_passages(spark):
    passage, line = prose(1, 80), "All rights reserved by nobody in particular. " * 2 + "Made up for the test."
    documents = [(i, f"{prose(100 + i, i)} {passage[i : 300 + i]} {prose(200 + i, 30)}\n{line}") for i in range(40)]
    documents += [(50 + i, documents[i][1]) for i in range(5)]  # copies
    documents += [(60, "a" * 700), (61, "ab" * 90), (62, line[:99]), (63, line[:100]), (64, f"{passage}\n{passage}")]
    documents += [(70, None), (71, ""), (72, "é"), (73, prose(3, 20_000) + passage), (None, passage)]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string").withColumns({c: F.lit(1) for c in ("doc", "twin", "begin", "places", "of")})
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_passages.without_repeats(frame.repartition(5)).collect()]
    assert sorted(found, key=str) == sorted(unrepeated(documents), key=str)
    assert repeated_passages.without_repeats(frame.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_a_passage_once(spark):
    text = prose(9, 100)
    frame = spark.createDataFrame([(1, text), (1, text), (1, f"{text}!"), (2, text)], "doc_id bigint, text string")
    found = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in repeated_passages.without_repeats(frame).collect())
    n = len(text.encode())
    # One of the two texts with id 1 is the first; rows with equal texts are one document.
    assert found in (Counter({(1, n, 0): 2, (1, n + 1, n): 1, (2, n, n): 1}), Counter({(1, n, n): 2, (1, n + 1, 0): 1, (2, n, n): 1}))


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each leaf's siblings from its level upwards."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for k, node in enumerate(under):
            run = nodes[k - k % 3 : k - k % 3 + 3]
            for leaf in node:
                paths[leaf].append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
        nodes, under = [digest(*nodes[k : k + 3]) for k in runs], [sum(under[k : k + 3], []) for k in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 3}, {"b": 2, "a": 100, "é": 28, "z": 4, "": 1, None: 9}])
def test_manifest(spark, sizes):
    rows = [(f"{source}{i}", source, i, digest(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    random.Random(0).shuffle(rows)
    frame = spark.createDataFrame(rows, "name string, source string, doc_id int, leaf string")
    found = {r.name: r for r in manifest.prove(frame, "source", "doc_id", "leaf").withColumn("again", manifest.fold(F.col("leaf"), F.col("path"))).collect()}
    assert len(found) == len(rows)
    groups = defaultdict(list)
    for name, source, i, leaf in sorted(rows, key=lambda r: r[2]):
        groups[source].append((name, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[s]]) for s in order]
    root, above = plain_tree([t[0] for t in trees])
    for source, (subroot, paths), top in zip(order, trees, above, strict=True):
        for (name, _), path in zip(groups[source], paths, strict=True):
            r = found[name]
            assert (r.subroot, r.root, r.again, [tuple(p) for p in r.path]) == (subroot, root, root, path + top)


def test_manifest_notices_changes_and_null_values(spark):
    rows = spark.createDataFrame([(1, "a\nb"), (2, None), (3, ""), (None, "é")], "doc_id int, text string")
    leaves = [r[0] for r in rows.select(manifest.digest(F.col("doc_id"), F.col("text"))).collect()]
    assert leaves == [digest(t) for t in ("1:13:a\nb", "1:2-", "1:30:", "-2:é")]
    proven = manifest.prove(rows.withColumns({"leaf": manifest.digest(F.col("text")), "g": F.lit(7)}), "g", "doc_id", "leaf")
    assert proven.where(manifest.fold(F.lit("x"), F.col("path")) == F.col("root")).count() == 0
    assert manifest.prove(proven.select("doc_id", "g", "leaf").limit(0), "g", "doc_id", "leaf").count() == 0


def plain_phrases(documents, least, first):
    counts, words = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in documents:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*(own[i:] for i in range(k)), strict=False))
    out = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in known.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * b >= 80 * known[q[i:j]]}
        rows = []
        for p in known.keys() - inside:
            score, k = min((2_000_000 * known[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -known[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, le, r, words[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(rows)[:first], 1)}
    return out


@pytest.mark.parametrize("least,first", [(30, 2000), (4, 25)])
def test_phrases(spark, least, first):
    documents = [(lang, f"{prose(i, 150)}. Ba  Ran\tkolep, {prose(i % 3, 9)}; {'x ' * (i % 5)}") for i, lang in enumerate(["en", "fr", None, "und"] * 15)]
    documents += [("en", None), ("en", ""), ("en", " \t\n"), ("fr", "one"), ("de", "é É"), ("en", "y" * 3_000_000), ("fr", prose(7, 30_000))]
    frame = spark.createDataFrame(documents, "lang string, text string").withColumns({c: F.lit(1) for c in ("phrase", "n", "next", "a", "value")})
    assert {tuple(r) for r in collocations.phrases(frame.repartition(3), least, first).collect()} == plain_phrases(documents, least, first)
    assert collocations.phrases(frame.limit(0)).count() == 0


def test_stripes_count_only_frequent_phrases(spark):
    frame = spark.createDataFrame([("en", f"new york city hall{i} is{i} old{i}") for i in range(8)] + [("fr", "new york")], "lang string, text string")
    found = Counter((r.size, r.n) for r in collocations.stripes(frame.repartition(3), 5).collect())
    assert found == {(1, 8): 3, (2, 8): 2, (3, 8): 1}
