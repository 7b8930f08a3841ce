"""Languages of a text as a mixture, inferred by expectation-maximisation.

A text's n-grams are seen as drawn from several languages at unknown proportions.  Languages are
added one by one, each time refitting the proportions, for as long as the likelihood gains more
than the penalty for another language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from linkrank.llm.text import texts

GRAM = 4  # bytes
_BITS = 16
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in bytes(range(256)).lower())
_LETTER = regex.compile(r"\p{L}")


def _grams(text: bytes) -> np.ndarray:
    """Hashed n-grams of the letters of ``text``, with every other character as a space."""
    a = np.frombuffer(b" " + text.translate(_LETTERS) + b" " * (GRAM - 1), np.uint8).astype(np.uint32)
    n = len(a) - GRAM + 1
    h = a[:n] | a[1:n + 1] << np.uint32(8) | a[2:n + 2] << np.uint32(16) | a[3:n + 3] << np.uint32(24)
    return (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def fit(docs: DataFrame, per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """Learn from labelled ``docs`` ``(doc_id, text, lang)``: the languages and their n-gram probabilities.

    About ``per_language`` documents of each language are used, chosen by a hash of their id, so the
    model's cost is bounded whatever the size of the corpus.  Rows without language or text are left out.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((1 << _BITS, 0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), texts(b.column(1)), strict=True):
                sums.setdefault(lang, np.zeros(1 << _BITS)).__iadd__(np.bincount(_grams(text), minlength=1 << _BITS))
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tobytes() for v in sums.values()])],
                                             ["lang", "counts"])

    # A language's documents meet in one task, which their bounded number allows.
    found = chosen.select("lang", "text").repartition(len(counts), "lang").mapInArrow(run, "lang string, counts binary")
    tables = {r["lang"]: np.frombuffer(r["counts"]) for r in found.collect()}
    langs = sorted(tables)
    c = np.stack([tables[x] for x in langs], axis=1) + 0.5
    return langs, c / c.sum(axis=0)


def mixture(counts: np.ndarray, p: np.ndarray, steps: int = 12) -> tuple[dict[int, float], float]:
    """Proportions of the languages that a text's n-grams call for, and the best one's posterior.

    ``counts``: how often each distinct n-gram occurs; ``p``: its probability in each language.
    N-grams overlap, so each letter counts ``GRAM`` times: the penalty and posterior allow for it.
    """
    n = counts.sum()
    single = counts @ np.log(p)
    best = int(single.argmax())
    posterior = 1 / np.exp((single - single[best]) / GRAM).sum()
    chosen, share, likelihood = [best], np.ones(1), single[best]
    penalty = GRAM * np.log(n + 1)
    while len(chosen) < p.shape[1]:
        # How fast the likelihood grows as a language's share leaves 0.
        pull = (counts / (p[:, chosen] @ share)) @ p
        pull[chosen] = 0
        new = int(pull.argmax())
        if pull[new] <= n:
            break
        q = p[:, [*chosen, new]]
        pi = np.append(share * 0.8, 0.2)
        for _ in range(steps):
            pi = pi * ((counts / (q @ pi)) @ q) / n
        gained = counts @ np.log(q @ pi)
        if gained - likelihood <= penalty:
            break
        chosen, share, likelihood = [*chosen, new], pi, gained
    return dict(zip(chosen, share.tolist(), strict=True)), posterior


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], whole: bool = False) -> DataFrame:
    """Languages of each document of ``docs`` ``(doc_id, text)``, from its whole text.

    ``doc_id``, ``lang_pred`` (the language with the largest share), ``score`` (its share; of a text in one
    language, its posterior probability) and ``languages`` (all shares).  Text that is null or has
    no letter, and any text if no language was learned: ``und``, score 0 and no shares.  One row per
    input row; null and repeated ids are kept as they are.  Other columns are ignored, or with ``whole`` stay beside the results.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model[0], model[1].astype(np.float32)))  # 256 KB for each language
    sent = docs if whole else docs.selectExpr("cast(doc_id as long) doc_id", "text")
    at, given = sent.columns.index("text"), sent if whole else sent.drop("text")
    stay = [sent.columns.index(c) for c in given.columns]
    schema = StructType([*given.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("languages", MapType(StringType(), DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = shared.value
        for b in batches:
            preds, scores, shares = [], [], []
            for text in texts(b.column(at)):
                if not langs or not text or not (re.search(rb"[A-Za-z]", text) or _LETTER.search(text.decode("utf-8", "replace"))):
                    preds.append("und")
                    scores.append(0.0)
                    shares.append([])
                    continue
                count = np.bincount(_grams(text), minlength=1 << _BITS)
                seen = np.flatnonzero(count)
                found, posterior = mixture(count[seen].astype(float), table[seen].astype(float))
                top = max(found, key=found.get)
                preds.append(langs[top])
                scores.append(min(1.0, found[top] if len(found) > 1 else posterior))
                shares.append([(langs[k], v) for k, v in found.items()])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(i) for i in stay), pa.array(preds), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                schema.names)

    return sent.mapInArrow(run, schema)
