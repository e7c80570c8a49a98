"""Find licence notices through a positional index of rare words.

Document frequencies over the whole corpus tell which words of the licence texts are rare. A
text is looked up by these words alone: each one found at place i, and standing at place p of
a notice, proposes that the notice starts at i - p. Proposals that agree are weighed by
inverse document frequency, and a notice counts only if its key phrase stands there in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import map_batches, text_bytes
from quarry.sources.tables import read_table

#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of licence notices: label, text, and the phrase that must be complete.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
     "apache license version 2 0"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("cc-by-notice", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
)
RARE_WORDS = 6
LEAST_SCORE = 0.5
_SLACK = 2
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lowered."""
    return text.translate(_WORDS).split()


def document_frequencies(docs: DataFrame, words: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of texts, and how many of them hold each of ``words``."""
    def count(batch):
        seen = Counter(w for t in text_bytes(batch.column("text")) for w in words.intersection(license_words(t)))
        return {"word": pa.array([b"", *seen], pa.binary()), "n": pa.array([batch.num_rows, *seen.values()], pa.int64())}

    rows = map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = dict.fromkeys(words, 0) | {bytes(r["word"]): r["n"] for r in rows}  # one for each licence word
    return found.pop(b"", 0), found


class NoticeIndex:
    """Postings of each template's rarest words, and what is needed to check a proposal."""

    def __init__(self, texts: int, frequency: dict[bytes, int]):
        self.idf = {w: math.log((1 + texts) / (1 + n)) + 0.01 for w, n in frequency.items()}
        self.templates, self.postings = [], {}
        for phrase, label in PHRASES.items():
            self._add(label, phrase, phrase, 1)
        for label, text, key in NOTICES:
            self._add(label, text, key, RARE_WORDS)

    def _add(self, label: str, text: str, key: str, rare: int) -> None:
        words, key = text.encode().split(), key.encode().split()
        at = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
        for p in sorted(range(len(words)), key=lambda p: (-self.idf[words[p]], p))[:rare]:
            self.postings.setdefault(words[p], []).append((len(self.templates), p))
        self.templates.append((label, words, key, at))

    def search(self, words: list[bytes]) -> tuple[list[int], set[str], set[str], float]:
        """Starts of all phrases, labels of phrases, labels of notices, and the best score."""
        proposals = defaultdict(set)
        for i, w in enumerate(words):
            if w in self.postings:
                for template, p in self.postings[w]:
                    proposals[template].add(i - p)
        places, named, noticed, best = [], set(), set(), 0.0
        for template, starts in proposals.items():
            label, text, key, at = self.templates[template]
            if template < len(PHRASES):
                found = [s for s in starts if s >= 0 and words[s: s + len(key)] == key]
                places += found
                named |= {label} if found else set()
                best = 1.0 if found else best
                continue
            whole = sum(self.idf[w] for w in text)
            for s in starts:
                if any(words[k: k + len(key)] == key for k in range(max(0, s + at - _SLACK), s + at + _SLACK + 1)):
                    near = sum(self.idf[w] for p, w in enumerate(text) if w in words[max(0, s + p - _SLACK): max(0, s + p + _SLACK + 1)])
                    if near >= LEAST_SCORE * whole:
                        noticed.add(label)
                        best = max(best, min(1.0, near / whole))
        return places, named, noticed, best


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase of PHRASES stands),
    ``first_word`` and ``last_word`` (their least and greatest start, null without any),
    ``base_labels``, ``labels`` (with those of NOTICES; sorted, joined by commas) and
    ``score``, the largest share of a licence text's weight that was found. A null text
    counts as empty. Each row is judged by itself, so repeated rows have equal results.
    """
    known = {w.encode() for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in text.split()}
    index = NoticeIndex(*document_frequencies(docs, known))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batch):
        rows = []
        for text in text_bytes(batch.column("text")):
            words = license_words(text)
            places, named, noticed, best = index.search(words)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                         ",".join(sorted(named)), ",".join(sorted(named | noticed)), best))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return {"doc_id": batch.column("doc_id")} | {
            name: pa.array(values, kind) for name, values, kind in zip(names, zip(*rows), kinds)}

    return map_batches(docs.select("doc_id", "text"), scan,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
