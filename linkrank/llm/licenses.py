"""License notices in texts: known phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

from linkrank.llm.text import plain, texts

# Phrases that name a license on their own: words, label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening words of common notices, lower-cased and without punctuation: label, words.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software "
           "and associated documentation files to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the "
           "gnu general public license as published by the free software foundation",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
}


def token_counts(docs: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How often each of ``tokens`` occurs in all texts of ``docs``; the order of the join needs it."""
    wanted = {t.encode() for t in tokens}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for b in batches:
            for text in texts(b.column(0)):
                words = plain(text or b"").split()
                if not wanted.isdisjoint(words):
                    total.update(filter(wanted.__contains__, words))
        yield pa.RecordBatch.from_arrays([pa.array([k.decode() for k in total], pa.string()),
                                          pa.array(list(total.values()), pa.int64())], ["token", "n"])

    counted = docs.select("text").mapInArrow(run, "token string, n long").groupBy("token").sum("n")
    return dict.fromkeys(tokens, 0) | {t: n for t, n in counted.collect()}  # a row for each template token at most


def _best_block(hits: list[tuple[int, bytes]], size: int, width: int) -> tuple[int, int, int]:
    """Most distinct tokens among the hits within ``width`` consecutive words: count, first and last word."""
    inside: Counter = Counter()
    best, left = (0, 0, 0), 0
    for at, token in hits:
        inside[token] += 1
        while hits[left][0] <= at - width or inside[hits[left][1]] > 1:
            inside[hits[left][1]] -= 1
            if not inside[hits[left][1]]:
                del inside[hits[left][1]]
            left += 1
        best = max(best, (len(inside), hits[left][0], at), key=lambda x: x[0])
        if best[0] == size:
            break
    return best


def _separate_blocks(hits: list[tuple[int, bytes]], size: int, need: int, width: int) -> list[tuple[int, int, int]]:
    """As many blocks with ``need`` distinct tokens as fit side by side, in order; each as in :func:`_best_block`.

    Taken from the end, each block starts as late as it can, which leaves the most room for those before
    it.  From the start, each then takes the best block in the room up to the next one.
    """
    starts: list[int] = []
    inside: Counter = Counter()
    right = len(hits) - 1
    for left in range(len(hits) - 1, -1, -1):
        inside[hits[left][1]] += 1
        while hits[right][0] >= hits[left][0] + width or inside[hits[right][1]] > 1:
            inside[hits[right][1]] -= 1
            if not inside[hits[right][1]]:
                del inside[hits[right][1]]
            right -= 1
        if len(inside) >= need:
            starts.append(left)
            inside.clear()
            right = left - 1
    out, at = [], 0
    for end in [*reversed(starts[:-1]), len(hits)]:
        out.append(_best_block(hits[at:end], size, width))
        at = bisect_right(hits, out[-1][2], key=lambda hit: hit[0])
    return out


def scan(docs: DataFrame, containment: float = 0.8, slack: float = 1.5,
         templates: dict[str, str] | None = None) -> DataFrame:
    """License notices of each document of ``docs`` ``(doc_id, text)``.

    ``doc_id``, ``n_words``, ``n_phrases``, ``first_word`` and ``last_word`` (smallest and largest start of a
    phrase), ``phrase_labels``, ``notice_labels`` (arrays, sorted), ``score`` (1 for a phrase, else the
    largest containment found) and ``blocks``: of each notice, also of several with one label, its label, first and last word and containment.

    A block is any run of up to ``slack`` times a template's words; it matches if it holds at least
    ``containment`` of the template's distinct words.  Template words are ordered by how often the whole corpus
    uses them, rarest first.  A matching block must hold one of the first few of that order (prefix filter); a text
    must have enough words (length filter); and if a text's rarest template word stands too far down
    the order, too few words are left (positional filter).  None of them loses a match.

    One row per input row.  Null or empty text: no words, score 0.  Other columns are ignored.
    """
    templates = {k: v.split() for k, v in (TEMPLATES if templates is None else templates).items()}
    often = token_counts(docs, {w for words in templates.values() for w in words})
    join = []
    for label, words in templates.items():
        order = [w.encode() for w in sorted(set(words), key=lambda w: (often[w], w))]
        need = ceil(containment * len(order) - 1e-9)
        join.append((label, order, need, set(order[:len(order) - need + 1]), ceil(slack * len(words))))
    phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
    known = set().union(*(prefix for _, _, _, prefix, _ in join))
    block = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("containment", pa.float64())])
    schema = ("doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
              "notice_labels array<string>, score double, blocks array<struct<label:string,first:bigint,last:bigint,containment:double>>")

    def of(text: bytes | None) -> tuple:
        words = plain(text or b"").split()
        starts, labels, blocks = [], set(), []
        line = b" " + b" ".join(words) + b" "
        for phrase, label in phrases:
            at = line.find(phrase)
            while at >= 0:
                starts.append(line.count(b" ", 0, at))
                labels.add(label)
                at = line.find(phrase, at + 1)
        best = 0.0
        present = known.intersection(words)
        for label, order, need, prefix, width in join:
            if len(words) < need or present.isdisjoint(prefix):
                continue
            own = set(order).intersection(words)
            if min(order.index(w) for w in own) + need > len(order) or len(own) < need:
                continue
            hits = [(i, w) for i, w in enumerate(words) if w in own]
            most = _best_block(hits, len(order), width)[0]
            if most >= need:
                blocks += [{"label": label, "first": first, "last": last, "containment": count / len(order)}
                           for count, first, last in _separate_blocks(hits, len(order), need, width)]
                best = max(best, most / len(order))
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels),
                sorted({b["label"] for b in blocks}), 1.0 if starts else best, blocks)

    kinds = [*[pa.int64()] * 4, pa.list_(pa.string()), pa.list_(pa.string()), pa.float64(), pa.list_(block)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = list(zip(*map(of, texts(b.column(1))), strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c, t) for c, t in zip(rows, kinds, strict=True)]],
                [c.split()[0] for c in schema.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)
