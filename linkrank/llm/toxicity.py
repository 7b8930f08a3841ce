"""Toxicity by the nearest labelled examples, in exact TF-IDF cosine.

Terms are runs of letters within words (character n-grams), of which the labelled examples choose the
telling ones.  Examples lie in blocks; an inverted index keeps, for each term, its largest weight in each
block.  That bounds the cosine of everything in a block, so blocks that cannot hold a nearer example are
skipped without changing the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.text import texts

GRAM = 6  # bytes
_BITS = 22
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in bytes(range(256)).lower())
BLOCK = 64  # examples


def _grams(text: bytes) -> np.ndarray:
    """Hashed n-grams of the letters of ``text``; words are set off by spaces."""
    a = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" " * GRAM, np.uint8).astype(np.uint64)
    n = len(a) - GRAM + 1
    h = a[:n].copy()
    for k in range(1, GRAM):
        h |= a[k:n + k] << np.uint64(8 * k)
    return (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


def _lookup(terms: np.ndarray) -> np.ndarray:
    """For each hash, the number of its term from 1, or 0."""
    table = np.zeros(1 << _BITS, np.uint16)
    table[terms] = np.arange(1, len(terms) + 1)
    return table


def _counts(text: bytes | None, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms in a text and how often they occur."""
    found = table[_grams(text or b"")]
    return np.unique(found[found > 0].astype(np.int64) - 1, return_counts=True)


@dataclass
class Model:
    """Terms, their weights, the examples' vectors by block, and what scores mean."""

    terms: np.ndarray      # hashes
    idf: np.ndarray
    vectors: np.ndarray    # blocks x terms x BLOCK, unit length
    largest: np.ndarray    # terms x blocks
    toxic: np.ndarray      # of each example
    ids: np.ndarray        # documents of the examples
    prior: float           # share of toxic ones among examples without any term

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine, and the cosines; ties to the earlier example."""
        bound = weights @ self.largest[terms]
        best, score = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) == k and bound[b] < score[-1] - 1e-6:
                break
            best = np.append(best, np.arange(b * BLOCK, (b + 1) * BLOCK))
            score = np.append(score, weights @ self.vectors[b][terms])
            top = np.lexsort((best, -score))[:k]
            best, score = best[top], score[top]
        return best[score > 0], score[score > 0]

    def score(self, text: bytes | None, table: np.ndarray, k: int) -> tuple[float, list[int]]:
        terms, count = _counts(text, table)
        if not len(terms):
            return self.prior, []
        weights = (1 + np.log(count)) * self.idf[terms]
        near, cosine = self.nearest(terms, weights / np.linalg.norm(weights), k)
        if not len(near):
            return self.prior, []
        # Two votes at the prior keep a lone or distant neighbour from deciding alone.
        votes = cosine ** 2
        doubt = 0.05
        return float((votes @ self.toxic[near] + doubt * self.prior) / (votes.sum() + doubt)), self.ids[near[:3]].tolist()


def fit(docs: DataFrame, labels: DataFrame, examples: int = 12_000, terms: int = 1024) -> Model:
    """Learn from ``labels`` ``(doc_id, toxic)`` of ``docs`` ``(doc_id, text)``; count how common terms are in all ``docs``.

    At most about ``examples`` labelled documents are used, chosen by a hash of their id.  Their number bounds
    the index that every task receives.  Labels other than 0 and 1 are left out; of a document's labels, the largest counts.
    Without labels, all scores are 0.5.

    ``terms`` bounds the vectors: the most telling n-grams of toxic examples are their dimensions, since over all
    words the nearest examples are those on the same subject, toxic or not.
    """
    labels = (labels.selectExpr("cast(doc_id as long) doc_id", "cast(toxic as long) toxic").where("toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, examples / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The number of examples bounds the broadcast.
    sample = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column(0).to_pylist(), texts(b.column(1)), b.column(2).to_pylist(), strict=True)]
        seen, total = np.zeros((2, 1 << _BITS), np.int32), np.zeros(2)
        for _, text, toxic in rows:
            seen[toxic][np.unique(_grams(text or b""))] += 1
            total[toxic] += 1
        # Likelihood ratio of a term's own share of toxic texts against the overall share.
        m, overall = seen.sum(axis=0), total / max(1, total.sum())
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * sum(np.nan_to_num(seen[k] * np.log(seen[k] / (m * overall[k]))) for k in (0, 1))
            ratio[seen[1] / total[1] < 5 * seen[0] / total[0]] = 0  # only terms at home in toxic texts
        chosen = np.sort(np.argsort(-ratio, kind="stable")[:terms])
        chosen = chosen[ratio[chosen] > 28]  # about one in ten million gets there by chance
        table = _lookup(chosen)
        counts = [_counts(text, table) for _, text, _ in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array([chosen.tolist()] + [None] * len(rows), pa.list_(pa.int64())),
             pa.array([None, *[r[0] for r in rows]], pa.int64()), pa.array([None, *[r[2] for r in rows]], pa.int64()),
             pa.array([None, *[c[0] for c in counts]], pa.list_(pa.int64())),
             pa.array([None, *[c[1] for c in counts]], pa.list_(pa.int64()))], ["chosen", "doc_id", "toxic", "terms", "counts"])

    found = sample.repartition(1).mapInArrow(
        choose, "chosen array<long>, doc_id long, toxic long, terms array<long>, counts array<long>").collect()
    chosen = np.array(next((r["chosen"] for r in found if r["chosen"] is not None), []), np.int64)
    rows = sorted((r for r in found if r["chosen"] is None), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    df, n = document_frequencies(docs, chosen)
    idf = np.log((n + 1) / (df + 1)) + 1

    bare = [r["toxic"] for r in rows if not r["terms"]]
    telling = [r for r in rows if r["terms"]]
    # Examples with the same strongest term share a block, which keeps the bounds tight.
    telling.sort(key=lambda r: r["terms"][int(np.argmax(np.log1p(r["counts"]) * idf[r["terms"]]))])
    blocks = -(-len(telling) // BLOCK)
    vectors = np.zeros((blocks, len(chosen), BLOCK), np.float32)
    for i, r in enumerate(telling):
        w = (1 + np.log(r["counts"])) * idf[r["terms"]]
        vectors[i // BLOCK, r["terms"], i % BLOCK] = w / np.linalg.norm(w)
    pad = blocks * BLOCK - len(telling)
    prior = (sum(bare) + 0.5) / (len(bare) + 1)
    return Model(chosen, idf, vectors, vectors.max(axis=2).T if blocks else np.zeros((len(chosen), 0)),
                 np.array([r["toxic"] for r in telling] + [0] * pad, float),
                 np.array([r["doc_id"] or 0 for r in telling] + [0] * pad, np.int64), prior)


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all ``docs`` each term occurs, and the number of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, df = _lookup(terms), np.zeros(len(terms) + 1, np.int64)
        for b in batches:
            df[-1] += b.num_rows
            for text in texts(b.column(0)):
                df[_counts(text, table)[0]] += 1
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(df[at])], ["term", "n"])

    df = np.zeros(len(terms) + 1, np.int64)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").sum("n").collect():
        df[term] = n
    return df[:-1], int(df[-1])


def score(docs: DataFrame, model: Model, neighbours: int = 15) -> DataFrame:
    """Toxicity of each document of ``docs`` ``(doc_id, text)``, from its whole text.

    ``doc_id``, ``score`` (0 to 1: the labels of the nearest examples, weighted by their nearness) and ``evidence``
    (the documents of up to three of them).  A text without any telling term, also a null or empty
    one, scores as such examples do.  One row per input row.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        table = _lookup(own.terms)
        for b in batches:
            found = [own.score(t, table, neighbours) for t in texts(b.column(1))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double, evidence array<long>")
