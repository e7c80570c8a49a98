"""Cut out word passages that occur more than once in a corpus.

The search follows recompression. Each text starts as a row of word symbols; every round
replaces runs of one symbol and then pairs of neighbouring symbols by new ones. A new
symbol's name is a hash of what it replaces, so all tasks agree on names without sharing a
dictionary. Whether two neighbours join depends only on the words nearby, so equal passages
hold equal symbols away from their edges. Each window picks one such symbol as its anchor:

1. anchors found once in the corpus rule out every window they stand for;
2. the remaining windows are compared by the names of all their words;
3. words of windows found more than once are cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix, signed, text_bytes, with_row_key, word_hashes
from quarry.sources.tables import read_table

_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95))
_CHUNK_WORDS = 1_000_000
_PLACES = "name long, check int, known boolean, _id long, _tag int, at int, len int"


class _Names:
    """Names of word ranges, from prefix sums of a polynomial in one of two bases."""

    def __init__(self, words: np.ndarray, base: np.uint64):
        inverse = np.uint64(pow(int(base), -1, 2**64))
        power, self.back = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), b)))
                            for b in (base, inverse))
        self.sums = np.append(np.uint64(0), np.cumsum(words * power[:-1], dtype=np.uint64))

    def of(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self.sums[hi] - self.sums[lo]) * self.back[lo] + (hi - lo).astype(np.uint64))


def _merge(name, doc, first, named):
    """Start and end index of each group of symbols, and the names and texts of the groups."""
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(name)) - 1
    return starts, ends, named(starts, ends), doc[starts]


def interior_symbols(words: np.ndarray, bounds: np.ndarray, rounds: int) -> list[tuple]:
    """(name, lo, hi) of the symbols after each round. ``[lo, hi)`` are the words that fix a
    symbol: wherever these words stand, the same symbol arises. ``bounds`` are the texts'
    offsets in ``words``; a symbol that depends on a text's edge reaches beyond it."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    name, lo = words, np.arange(len(words))
    hi = lo + 1
    levels = [(name, lo, hi)]
    for k in range(rounds):
        for runs in (True, False):
            inner = doc[1:] == doc[:-1]
            left = np.concatenate(([-1], np.where(inner, lo[:-1], bounds[doc[1:]] - 1)))
            right = np.append(np.where(inner, hi[1:], bounds[doc[:-1] + 1] + 1), bounds[-1] + 1)
            if runs:
                joined = np.concatenate(([False], inner & (name[1:] == name[:-1])))
                starts, ends, new, doc = _merge(name, doc, ~joined, lambda s, e: np.where(
                    e > s, mix(name[s] * _BASES[0] + (e - s).astype(np.uint64)), name[s]))
                lo, hi = left[starts], right[ends]
            else:
                opens = (mix(name + np.uint64(k)) & np.uint64(1)).astype(bool)
                joined = np.concatenate(([False], inner & opens[:-1] & ~opens[1:]))
                starts, ends, new, doc = _merge(name, doc, ~joined, lambda s, e: np.where(
                    e > s, mix(mix(name[s]) * _BASES[1] + name[e]), name[s]))
                alone = starts == ends
                lo = np.where(alone & ~opens[starts], left[starts], lo[starts])
                hi = np.where(alone & opens[ends], right[ends], hi[ends])
            name = new
        levels.append((name, lo, hi))
    return levels


def _least(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Index of the first smallest value in each range ``[lo, hi)``, none of them empty."""
    best, span, out = np.arange(len(values)), 1, np.empty(len(lo), np.int64)
    todo = hi - lo
    while True:
        now = (todo >= span) & (todo < 2 * span)
        a, b = best[lo[now]], best[hi[now] - span]
        out[now] = np.where(values[b] < values[a], b, a)
        if not (todo >= 2 * span).any():
            return out
        a, b = best[:-span], best[span:]
        best = np.append(np.where(values[b] < values[a], b, a), best[len(a):])
        span *= 2


def window_anchors(words: np.ndarray, bounds: np.ndarray, window: int, rounds: int = 3):
    """Start of each window inside one text, and the word range of its anchor: the least
    named symbol of the highest level that the window's own words fix."""
    last = np.repeat(bounds[1:], np.diff(bounds)) - window
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    lo, hi = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))
    for name, a, b in reversed(interior_symbols(words, bounds, rounds)):
        if not len(todo):
            break
        i = np.searchsorted(a, starts[todo], "left")
        j = np.searchsorted(b, starts[todo] + window, "right")
        some = j > i
        pick = _least(mix(name), i[some], j[some])
        lo[todo[some]], hi[todo[some]] = a[pick], b[pick]
        todo = todo[~some]
    return starts, lo, hi


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts of about a million words at a time: rows, word hashes and text offsets. Texts
    without words hold no passage; a chunk of nothing else is left out."""
    for batch in batches:
        rows, hashes, size = [], [], 0
        for i, text in enumerate(text_bytes(batch.column("_text"))):
            rows.append(i)
            hashes.append(word_hashes(text.split()))
            size += len(hashes[-1])
            if size >= _CHUNK_WORDS or i == batch.num_rows - 1:
                if size:
                    bounds = np.concatenate(([0], np.cumsum([len(h) for h in hashes])))
                    yield batch.take(pa.array(rows)), np.concatenate(hashes), bounds
                rows, hashes, size = [], [], 0


def _places(rows: pa.RecordBatch, doc: np.ndarray, at: np.ndarray, name: np.ndarray, check: np.ndarray) -> pa.RecordBatch:
    """Rows to look up. What this chunk alone shows to be repeated is marked known, in runs of
    consecutive places; the other chunks get one row for it, at place -1."""
    _, first, group, count = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
    known = count[group] > 1
    runs = np.flatnonzero(known)
    new = np.append(True, (np.diff(at[runs]) != 1) | (np.diff(doc[runs]) != 0)) if len(runs) else np.empty(0, bool)
    heads = np.flatnonzero(new)
    lengths = np.diff(np.append(heads, len(runs)))
    runs, once, seen = runs[heads], np.flatnonzero(~known), first[count > 1]
    pick = np.concatenate((runs, once, seen))
    none = np.zeros(len(pick), bool)
    none[len(runs) + len(once):] = True
    told = np.zeros(len(pick), bool)
    told[: len(runs)] = True
    ids, tags = (rows.column(c).to_numpy(zero_copy_only=False)[doc[pick]] for c in ("_id", "_tag"))
    return pa.RecordBatch.from_pydict({
        "name": signed(np.where(told, mix(name[pick] + at[pick].astype(np.uint64)), name[pick])),
        "check": check[pick].astype(np.uint32).view(np.int32), "known": told, "_id": ids, "_tag": tags,
        "at": np.where(none, -1, at[pick]).astype(np.int32),
        "len": np.concatenate((lengths, np.ones(len(pick) - len(runs)))).astype(np.int32),
    })


def _anchor_table(words, bounds, window):
    """Windows, the number of each one's anchor, and the anchors' texts and word ranges."""
    starts, lo, hi = window_anchors(words, bounds, window)
    key = lo * (window + 1) + (hi - lo)
    distinct, number = np.unique(key, return_inverse=True)
    lo = distinct // (window + 1)
    return starts, number, np.searchsorted(bounds, lo, "right") - 1, lo, lo + distinct % (window + 1)


def _flags(places: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """One flag for each item of each row, set where ``places`` has a run over it."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    change = np.zeros(offsets[-1] + 1, np.int64)
    flat = places.flatten()
    row = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    at = offsets[row] + flat.field("at").to_numpy()
    np.add.at(change, at, 1)
    np.add.at(change, at + flat.field("len").to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0


def _repeated(places: DataFrame) -> DataFrame:
    """For each text, the places whose name occurs at least twice."""
    same = Window.partitionBy("name", "check", "known")
    return (places.withColumn("n", F.count(F.lit(1)).over(same))
            .filter("(known or n > 1) and at >= 0")
            .groupBy("_id", "_tag").agg(F.collect_list(F.struct("at", "len")).alias("places")))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with every word cut from ``text`` that lies in a window of ``window`` words
    whose word sequence also starts elsewhere in the corpus, in the same text or another.

    Adds ``n_words`` and ``n_removed``; columns of ``docs`` with these names are replaced.
    Windows are judged on the texts as given, so all copies of a passage go. White space
    between kept words stays; the space after a cut word goes with it. Null texts stay null
    and count no words; texts shorter than the window stay whole; repeated rows count as
    copies of each other; an empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    texts = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_rest"), F.col("text").alias("_text"),
                                     F.col("doc_id").alias("_doc")), "_text", "_doc").drop("_doc")
    keyed = texts.select("_id", "_tag", "_text")

    def anchors(batches):
        for rows, words, bounds in _chunks(batches):
            _, _, doc, lo, hi = _anchor_table(words, bounds, window)
            first = np.searchsorted(doc, np.arange(len(bounds) - 1))
            names = [_Names(words, b).of(lo, hi) for b in _BASES]
            yield _places(rows, doc, np.arange(len(doc)) - first[doc], *names)

    def windows(batches):
        for rows, words, bounds in _chunks(batches):
            starts, number, doc, _, _ = _anchor_table(words, bounds, window)
            shared = _flags(rows.column("places"), np.bincount(doc, minlength=len(bounds) - 1))
            starts = starts[shared[number]]
            doc = np.searchsorted(bounds, starts, "right") - 1
            names = [_Names(words, b).of(starts, starts + window) for b in _BASES]
            yield _places(rows, doc, starts - bounds[doc], *names)

    schema = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("_rest"), "text").schema

    def cut(batches):
        for batch in batches:
            texts, words, removed = text_bytes(batch.column("_text")), [], []
            out, there = batch.column("_text").to_pylist(), batch.column("places")
            for i, text in enumerate(texts):
                if not there[i].is_valid:
                    words.append(len(text.split()))
                    removed.append(0)
                    continue
                letters = np.frombuffer(text, np.uint8)
                blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
                begin = np.flatnonzero(~blank & np.append(True, blank[:-1]))
                gone = np.zeros(len(begin) + 1, np.int64)
                for p in there[i].as_py():
                    gone[p["at"]] += 1
                    gone[p["at"] + p["len"] - 1 + window] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                edges = np.append(begin, len(text))
                keep = np.ones(len(text), bool)
                change = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                for a, b in change.reshape(-1, 2):
                    keep[edges[a]: edges[b]] = False
                out[i] = letters[keep].tobytes().decode()
                words.append(len(begin))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_pydict({
                "_rest": batch.column("_rest"), "text": pa.array(out, pa.string()),
                "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    # Both joins take the same columns of the texts, so Spark shuffles the texts once.
    candidates = texts.join(_repeated(keyed.mapInArrow(anchors, _PLACES)), ["_id", "_tag"])
    found = _repeated(candidates.mapInArrow(windows, _PLACES))
    done = texts.join(found, ["_id", "_tag"], "left").mapInArrow(
        cut, schema.add("n_words", "long").add("n_removed", "long"))
    return done.select(*[F.col("text") if c == "text" else F.col(f"_rest.`{c}`").alias(c)
                         for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def deduplicated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document, and a digest of the words that stay."""
    blank = " \t\n\x0b\f\r"
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(blank)), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
