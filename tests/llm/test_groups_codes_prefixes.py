"""Fingerprint groups, vector codes and prefix tries, each against a plain computation of the same thing."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from linkrank.llm import fingerprints, jobs, prefixes, vector_codes
from linkrank.llm.components import connected_components


def components(prints):
    """The smallest print that links of at most three bits lead to, for each print."""
    v = np.array(sorted(prints), np.int64)
    root = np.arange(len(v))
    while True:
        least = np.array([root[np.bitwise_count((v ^ x).view(np.uint64)) <= 3].min() for x in v])
        if np.array_equal(least, root):
            return {int(x): int(v[r]) for x, r in zip(v, root)}
        root = np.minimum(least, root)


def flipped(value, bits):
    for b in bits:
        value ^= np.uint64(1) << np.uint64(b)
    return value


def test_tree_search_joins_the_same_groups_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD", 300)  # many shards for few rows
    r = np.random.default_rng(5)
    # A dense crowd around one print, another whose upper half never changes, scattered pairs, and the all-zero print.
    crowd, half, some = r.integers(0, 1 << 63, 3, dtype=np.uint64)
    prints = [flipped(crowd, r.integers(0, 64, 5)) for _ in range(1500)] + [flipped(half, r.integers(0, 32, 9)) for _ in range(1500)]
    for x in r.integers(0, 1 << 63, 600, dtype=np.uint64):
        prints += [x, flipped(x, r.integers(0, 64, 4))]
    prints = {int(np.uint64(p).astype(np.int64)) for p in [*prints, 0, 7, some]}
    table = spark.createDataFrame([(p,) for p in prints], "print long").repartition(5)
    got = {p: p for p in prints} | {r.node: r.component for r in connected_components(fingerprints.links(table)).collect()}
    assert got == components(prints)


def test_fingerprint_groups_of_odd_documents(spark, tmp_path):
    text = "A b  c\td " + "common words of one long text " * 30
    rows = [(1, None), (2, ""), (3, " \n"), (9, text), (4, text.upper()), (5, "one"), (6, "ONE"), (None, text), (7, "two words"), (9, text), (8, "é É x")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, print int, size int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.near_fingerprint_groups(spark, str(tmp_path)).collect()

    def plain(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        return f"{sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)):016x}"

    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, plain(t)) for i, t in rows)
    assert {r.doc_id: r.component_id for r in got} == {None: None, 1: 1, 2: 1, 3: 1, 4: 4, 9: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert fingerprints.near_fingerprints(docs.limit(0)).count() == 0


def lloyd(x, width, entries=16, rounds=6):
    """Codes, distances and codebooks with every part compared to every entry in each round."""
    out = []
    for p in range(0, x.shape[1], width):
        part, book = x[:, p:p + width], x[:entries, p:p + width].copy()
        for k in range(rounds + 1):
            d = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = d.argmin(axis=1)
            for e in set(code.tolist()) if k < rounds else ():
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        out.append((code, d.min(axis=1), book))
    return out


def test_vector_codes_match_full_comparisons(spark, tmp_path):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(400, 16)) * 3).astype(np.float32) / 4096  # small whole numbers: many ties
    vectors[50:90] = vectors[3]
    nan = float("nan")
    odd = [None, [], [1.0] * 15 + [None], [nan] * 16, [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, 5, "y") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string").repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    want = lloyd(np.floor(vectors.astype(float) * 4096).astype(np.int64), 2)
    errors = sum(w[1] for w in want)
    labels = defaultdict(int)
    for row, e in zip(rows, errors):
        labels[row[2]] += int(e)
    digest = hashlib.sha256(",".join(str(v) for w in want for v in w[2].ravel()).encode()).hexdigest()
    got = sorted(map(tuple, jobs.coded_vectors(spark, str(tmp_path)).collect()))
    assert got == [(i, "".join(f"{w[0][i]:02x}" for w in want), int(errors[i]), labels[rows[i][2]], digest) for i in range(len(vectors))]


def test_vector_codes_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(2, [0.5, -0.5, 1.0]), (1, [0.5, -0.5, 1.0]), (1, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.encode(few.withColumn("label", F.lit(1)), parts=2)
    assert [b.shape for b in books] == [(3, 2), (3, 1)]
    assert sorted(map(tuple, coded.select("vec_id", "codes", "distances").collect())) == [
        (1, [0, 0], [0, 0]), (1, [1, 1], [0, 0]), (2, [1, 1], [0, 0])]
    none, books = vector_codes.encode(few.where("false").withColumn("label", F.lit(1)))
    assert (none.count(), books) == (0, [])


def test_prefix_nodes_of_odd_conversations(spark):
    # Made-up chat turns.
    turns = [(1, 1, "user", "hi you"), (1, 2, "bot", "hello"), (2, 2, "bot", "hello"), (2, 1, "user", "hi you"), (3, 1, "user", "hi you"),
             (4, None, None, None), (None, 1, "user", "lost"), (5, 1, "user", "hi you"), (5, 2, "bot", "bye"), (5, 2, "bot", "bye")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, n int")
    ids = spark.createDataFrame([(6,), (1,), (None,)], "conv_id long")
    digest = lambda *of: hashlib.sha256(",".join(map(str, of)).encode()).hexdigest()
    want = [(0, 1, None, 6, 2, 3, 7, digest(6)), (1, 1, 1, 4, 2, 2, 7, digest(3)), (1, 4, 1, 1, 0, 1, 0, digest(4)),
            (2, 1, 1, 2, 0, 1, 1, digest(1, 2)), (2, 5, 1, 1, 1, 1, 0, digest()), (3, 5, 5, 1, 0, 1, 0, digest(5))]
    for container in (100, 1):  # one container, and bursts down to single paths
        assert sorted(map(tuple, prefixes.prefix_nodes(table, ids, container).collect())) == want
    assert prefixes.prefix_nodes(table.limit(0)).count() == 0
    only = prefixes.prefix_nodes(table.limit(0), ids).collect()
    assert [tuple(r) for r in only] == [(0, 1, None, 2, 0, 1, 0, digest(1, 6))]
