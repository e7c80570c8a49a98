"""News-labelling jobs: validated training documents, label profiles, rebalancing,
splits, token and character encodings, text lines for a classifier and publishing.

Every job starts from :func:`validated_documents`: one row per ``doc_id`` (repeated rows
are copies), text = title and body joined by one space and trimmed, and the chosen label.
Rows without text or label go to a quarantine table, never to the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.text import joined_text, screening_normalize, scrub_for_training, strip_padding
from quarry.operators.ranking import global_rank
from quarry.operators.sampling import keep_last_per_class, repeat_to_cap, stratified_sides
from quarry.plans.newsdocs import LABEL_TASKS, latest_documents, latest_labels
from quarry.session import scratch_path
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.tables import SCHEMAS, read_table

LABEL_MARKER = "__label__"


def validated_documents(spark: SparkSession, root: str, task: str = "timeliness",
                        extra: list[str] | None = None, table: str = "news_docs") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``. ``valid`` has doc_id, text, label, lang, source and the
    ``extra`` stored columns; ``quarantine`` has doc_id and a reason."""
    if task not in LABEL_TASKS:
        raise ValueError(f"task must be one of {LABEL_TASKS}")
    extra = [c for c in dict.fromkeys(extra or []) if c not in ("doc_id", "text", "lang", "source", "published_at")]
    docs = latest_documents(spark, root, list(dict.fromkeys(["lang", "source", "published_at", task, *extra])), table)
    docs = docs.withColumn("text", F.trim(F.col("text")))
    reason = (F.when(F.length("text") == 0, F.lit("empty_text"))
              .when(F.col(task).isNull(), F.lit("missing_label")))
    tagged = docs.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason").isNull()).select(
        "doc_id", "text", F.col(task).cast("int").alias("label"), "lang", "source",
        "published_at", *extra)
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select("doc_id", F.col("_reason").alias("reason"))
    return valid, quarantine


def read_news_documents(spark: SparkSession, root: str, task: str = "timeliness") -> DataFrame:
    valid, _ = validated_documents(spark, root, task)
    return valid.select("doc_id", "text", "label", "lang", "source")


def run_read_news_documents(spark: SparkSession, input_root: str, output_root: str,
                            task: str = "timeliness") -> None:
    """Batch entry point: write the document table and its quarantine."""
    valid, quarantine = validated_documents(spark, input_root, task)
    valid.select("doc_id", "text", "label", "lang", "source").write.mode("overwrite").parquet(
        f"{output_root}/news_documents")
    quarantine.write.mode("overwrite").parquet(f"{output_root}/news_documents_quarantine")


def news_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of every value of the four labels in one scan: each document emits
    one (label, value) row per label, partial counts are combined before the shuffle, and
    shares are computed over the tiny aggregate."""
    docs = latest_labels(spark, root)
    long = docs.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("label_name"), F.col(t).cast("int").alias("value")) for t in LABEL_TASKS
    ])).alias("p")).select("p.*")
    counts = long.groupBy("label_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # Every document contributes exactly one row to each label, so a label's total is the
    # number of documents; the window runs over at most a few dozen aggregated rows.
    total = F.sum("n").over(Window.partitionBy("label_name"))
    return counts.select("label_name", "value", "n", (F.col("n") / total).alias("share"))


def news_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per (source, label) and over all sources (source null), with class
    weights (largest count in the group / count) and the ratio to the rest of the group.
    The all-sources rows roll up the small per-source aggregate, not the documents."""
    docs = read_news_documents(spark, root, "timeliness")
    per_source = docs.groupBy("source", "label").agg(F.count(F.lit(1)).cast("long").alias("n"))
    return class_balance(per_source)


def class_balance(per_source: DataFrame) -> DataFrame:
    """Weights and ratios of ``(source, label, n)`` and of all sources together. Documents without a
    source are a group of their own beside the rows for all sources."""
    counts = per_source.withColumn("all", F.lit(False))
    overall = counts.groupBy("label").agg(F.sum("n").cast("long").alias("n")).select(
        F.lit(None).cast("string").alias("source"), "label", "n", F.lit(True).alias("all"))
    group = Window.partitionBy("all", "source")
    rest = F.sum("n").over(group) - F.col("n")
    return counts.unionByName(overall).select(
        "source", "label", "n",
        (F.max("n").over(group) / F.col("n")).alias("weight"),
        F.when(rest == 0, F.lit(None)).otherwise(F.col("n") / rest).alias("ratio_to_rest"),
    )


def labelled_line(clean_text, label) -> F.Column:
    """``<text> __label__<class>``."""
    return F.concat(strip_padding(clean_text), F.lit(" " + LABEL_MARKER), label.cast("string"))


def write_labelled_news(spark: SparkSession, root: str) -> DataFrame:
    docs = read_news_documents(spark, root, "timeliness")
    return docs.select("doc_id", labelled_line(screening_normalize(F.col("text")), F.col("label")).alias("line"))


def parse_labelled_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Split each line at its last label marker; a space before the marker is optional.
    Gives ``text`` and integer ``label`` (null when the line has no marker)."""
    pattern = r"^(.*?) ?" + LABEL_MARKER + r"(-?[0-9]+)$"
    line = F.col(col)
    has = line.rlike(pattern)
    return lines.select(
        "*",
        F.when(has, F.regexp_extract(line, r"(?s)" + pattern[1:], 1)).alias("text"),
        F.when(has, F.regexp_extract(line, r"(?s)" + pattern[1:], 2).cast("int")).alias("label"),
    )


def run_write_labelled_news(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Write the lines as a text file, read them back and return ``(text, label, written,
    read)`` for each text and label whose numbers differ (none after a clean write)."""
    lines = write_labelled_news(spark, input_root)
    lines.select("line").write.mode("overwrite").text(output_path)
    docs = read_news_documents(spark, input_root, "timeliness").select(
        strip_padding(screening_normalize(F.col("text"))).alias("text"), "label", F.lit(1).alias("n"))
    back = spark.read.text(output_path).select(F.monotonically_increasing_id().alias("doc_id"), F.col("value").alias("line"))
    both = docs.union(parse_labelled_lines(back, "line").select("text", "label", F.lit(-1)))
    return both.groupBy("text", "label").agg(F.count_if(F.col("n") > 0).alias("written"), F.count_if(F.col("n") < 0).alias("read")).where(
        "written <> read")


def downsample_news(spark: SparkSession, root: str, cap: int = 1000) -> DataFrame:
    docs, _ = validated_documents(spark, root, "timeliness")
    kept = keep_last_per_class(docs, "label", [F.col("published_at"), F.col("doc_id")], cap)
    return kept.select("doc_id", "label", "text")


def split_documents(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 7,
                    table: str = "news_docs") -> DataFrame:
    """Validated timeliness documents with a ``side`` column (train or test)."""
    docs, _ = validated_documents(spark, root, "timeliness", table=table)
    return stratified_sides(docs, "label", "doc_id", test_share, seed, held="test", rest="train")


def split_news_stratified(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    return split_documents(spark, root, test_share, seed).select("doc_id", "label", "side")


def oversample_news(spark: SparkSession, root: str, cap: int = 2000, seed: int = 7) -> DataFrame:
    train = split_documents(spark, root, seed=seed).filter(F.col("side") == "train")
    out = repeat_to_cap(train, "label", [F.col("published_at").desc(), F.col("doc_id").desc()], cap)
    return out.select("doc_id", F.col("copy").cast("int").alias("copy"), "label")


def token_vocabulary(tokens: DataFrame, token_col: str = "token", first_id: int = 2) -> DataFrame:
    """Distinct tokens sorted by code point with dense ids from ``first_id``."""
    distinct = tokens.select(token_col).distinct()
    ranked = global_rank(distinct, [F.col(token_col)], rank_col="_tv")
    return ranked.select(token_col, (F.col("_tv") + F.lit(first_id - 1)).cast("int").alias("id"))


def _clean_words(spark: SparkSession, root: str) -> DataFrame:
    docs = read_news_documents(spark, root, "timeliness")
    clean = strip_padding(screening_normalize(F.col("text")))
    return docs.select("doc_id", F.when(F.length(clean) == 0, F.array().cast("array<string>"))
                       .otherwise(F.split(clean, " ")).alias("words"))


def encode_tokens(words: DataFrame, vocabulary: DataFrame, width: int, unknown_id: int = 1) -> DataFrame:
    """``(doc_id, ids, n_tokens)``: ids of the first ``width`` words (``unknown_id`` for
    words missing from the vocabulary), right-padded with 0 to exactly ``width``."""
    heads = words.select("doc_id", F.size("words").cast("int").alias("n_tokens"),
                         F.posexplode(F.slice("words", 1, width)).alias("pos", "token"))
    # The vocabulary can be as large as the corpus's distinct words, so the planner picks
    # the join; AQE turns it into a broadcast when the vocabulary is small.
    mapped = heads.join(vocabulary, "token", "left").select(
        "doc_id", "n_tokens", "pos", F.coalesce(F.col("id"), F.lit(unknown_id)).alias("id"))
    grouped = mapped.groupBy("doc_id", "n_tokens").agg(
        F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_p"))
    ids = F.transform("_p", lambda s: s["id"])
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.lit(width) - F.size(ids)))
    empty = words.filter(F.size("words") == 0).select(
        "doc_id", F.array_repeat(F.lit(0), width).alias("ids"), F.lit(0).alias("n_tokens"))
    return grouped.select("doc_id", padded.cast("array<int>").alias("ids"), "n_tokens").unionByName(empty)


def encode_news_tokens(spark: SparkSession, root: str, width: int = 16) -> DataFrame:
    words = _clean_words(spark, root)
    vocab = token_vocabulary(words.select(F.explode("words").alias("token")))
    return encode_tokens(words, vocab, width)


def run_encode_news_tokens(spark: SparkSession, input_root: str, output_root: str, width: int = 16) -> None:
    """Batch entry point: write the vocabulary side table, then the encoded documents."""
    words = _clean_words(spark, input_root)
    token_vocabulary(words.select(F.explode("words").alias("token"))).write.mode("overwrite").parquet(
        f"{output_root}/token_vocabulary")
    vocab = spark.read.parquet(f"{output_root}/token_vocabulary")
    encode_tokens(words, vocab, width).write.mode("overwrite").parquet(f"{output_root}/token_ids")


def _code_points(texts: pa.Array) -> np.ndarray:
    """The characters of all texts, one after the other."""
    return np.frombuffer("".join(texts.drop_null().to_pylist()).encode("utf-32-le"), np.uint32)


def char_windows(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """``(doc_id, chunk, x, y)``: disjoint chunks of ``length + 1`` characters from the start
    of each text, a shorter remainder dropped; x = ids of the first ``length`` characters,
    y = ids of the last ``length``. Ids number the distinct characters in code-point order
    from 0. No character becomes a row: each task looks its texts' characters up in the sorted
    vocabulary, which Unicode bounds."""
    span = length + 1

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, np.uint32)
        for batch in batches:
            found = np.union1d(found, _code_points(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], ["point"])

    points = docs.select(text_col).mapInArrow(distinct, "point int").distinct().toPandas()["point"]
    known = np.sort(points.to_numpy(np.uint32))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = batch.slice(at, 256).columns
                sizes = np.array([len(t or "") for t in texts.to_pylist()])
                chunks = sizes // span
                chunk = np.concatenate([np.arange(n) for n in chunks])
                start = np.repeat(np.cumsum(sizes) - sizes, chunks) + chunk * span
                windows = np.searchsorted(known, _code_points(texts)).astype(np.int32)[start[:, None].astype(int) + np.arange(span)]
                offsets = pa.array(np.arange(len(chunk) + 1, dtype=np.int32) * length)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(np.repeat(np.arange(len(sizes)), chunks))), pa.array(chunk.astype(np.int32)),
                    *[pa.ListArray.from_arrays(offsets, w.ravel()) for w in (windows[:, :-1], windows[:, 1:])]], ["doc_id", "chunk", "x", "y"])

    return docs.select("doc_id", text_col).mapInArrow(cut, "doc_id long, chunk int, x array<int>, y array<int>")


def next_char_windows(spark: SparkSession, root: str, length: int = 100) -> DataFrame:
    docs = latest_documents(spark, root, ["published_at"])
    scrubbed = docs.select("doc_id", scrub_for_training(F.col("text")).alias("scrubbed"))
    return char_windows(scrubbed, "scrubbed", length)


def news_delimited_round_trip(spark: SparkSession, root: str, separator: str = "\t", quote: str = '"', encoding: str = "UTF-8") -> DataFrame:
    """The news table after it was written as delimited text and loaded again."""
    news, path = read_table(spark, root, "news_docs"), scratch_path(spark, f"news-text-{uuid.uuid4().hex}")
    write_delimited(news, path, separator, quote, encoding)
    return read_delimited(spark, path, news.schema, separator, quote, encoding)[0]


def run_export_news(spark: SparkSession, input_root: str, path: str, separator: str = "\t", quote: str = '"', encoding: str = "UTF-8") -> None:
    """Batch entry point: the news table as delimited text for other systems."""
    write_delimited(read_table(spark, input_root, "news_docs"), path, separator, quote, encoding)


def run_import_news(spark: SparkSession, path: str, output_root: str, separator: str = "\t", quote: str = '"', encoding: str = "UTF-8") -> None:
    """Batch entry point: delimited news files as a table, and records that don't fit it apart."""
    schema = StructType.fromDDL(SCHEMAS["news_docs"])
    for name, table in zip(("news_docs", "news_docs_quarantine"), read_delimited(spark, path, schema, separator, quote, encoding)):
        table.write.mode("overwrite").parquet(f"{output_root}/{name}")


def publish_news_documents(spark: SparkSession, root: str, base_id: int = 1_000_000, batch: str = "b1") -> DataFrame:
    """Merge validated documents into the nested document template with consecutive ids
    in (published_at, doc_id) order and a batch tag."""
    docs, _ = validated_documents(spark, root, "timeliness", extra=[*LABEL_TASKS, "title", "body"])
    ranked = global_rank(docs, [F.col("published_at"), F.col("doc_id")], rank_col="_pub")
    doc = F.struct(
        F.struct("source", "lang", F.lit("new").alias("status")).alias("meta"),
        F.struct(F.coalesce("title", F.lit("")).alias("title"), F.coalesce("body", F.lit("")).alias("body")).alias("content"),
        F.struct(*[F.col(t).cast("int").alias(t) for t in LABEL_TASKS]).alias("labels"),
    )
    return ranked.select((F.lit(base_id) + F.col("_pub") - 1).cast("long").alias("pub_id"), "doc_id",
                         F.lit(batch).alias("batch"), doc.alias("doc"))


def run_publish_news_documents(spark: SparkSession, input_root: str, sink_path: str, sink_format: str = "parquet",
                               base_id: int = 1_000_000, batch: str = "b1") -> None:
    """Batch entry point: append the batch to the document sink (Parquet or JSON lines)."""
    publish_news_documents(spark, input_root, base_id, batch).write.mode("append").format(sink_format).save(sink_path)


# ---------------------------------------------------------------------------------------
# DuckDB reference SQL over the same tables (views named like the tables).

VALID_NEWS_SQL = """
SELECT doc_id, trim(coalesce(title, '') || ' ' || coalesce(body, '')) AS text,
       CAST(timeliness AS INTEGER) AS label, lang, source, published_at, title, body,
       timeliness, emotion, taste, region
FROM (SELECT DISTINCT ON (doc_id) * FROM news_docs)
WHERE length(trim(coalesce(title, '') || ' ' || coalesce(body, ''))) > 0 AND timeliness IS NOT NULL
"""

READ_NEWS_DOCUMENTS_SQL = f"SELECT doc_id, text, label, lang, source FROM ({VALID_NEWS_SQL})"

NEWS_LABEL_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM news_docs),
l AS (
  SELECT 'timeliness' AS label_name, timeliness AS value FROM d UNION ALL
  SELECT 'emotion', emotion FROM d UNION ALL
  SELECT 'taste', taste FROM d UNION ALL
  SELECT 'region', region FROM d
)
SELECT label_name, CAST(value AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM d) AS share
FROM l GROUP BY label_name, value
"""

NEWS_CLASS_BALANCE_SQL = f"""
WITH v AS ({VALID_NEWS_SQL}),
c AS (
  SELECT source, label, count(*) AS n FROM v GROUP BY source, label
  UNION ALL SELECT NULL, label, count(*) FROM v GROUP BY label
)
SELECT source, label, CAST(n AS BIGINT) AS n,
       max(n) OVER (PARTITION BY source) / n AS weight,
       CASE WHEN sum(n) OVER (PARTITION BY source) - n = 0 THEN NULL
            ELSE n / (sum(n) OVER (PARTITION BY source) - n) END AS ratio_to_rest
FROM c
"""

_CLEAN_SQL = (
    "regexp_replace(regexp_replace(' ' || regexp_replace(regexp_replace(text, "
    "'[~!@#$%^&*()_+,\\-./0-9:;<=>?{{}}|\\[\\]\\\\\"'']', ' ', 'g'), "
    "'[\\x{{1F600}}-\\x{{1F64F}}]', ' ', 'g') || ' ', '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), '^ | $', '', 'g')"
).replace("{{", "{").replace("}}", "}")

WRITE_LABELLED_NEWS_SQL = f"""
SELECT doc_id, {_CLEAN_SQL} || ' __label__' || CAST(label AS VARCHAR) AS line FROM ({VALID_NEWS_SQL})
"""

DOWNSAMPLE_NEWS_SQL = f"""
SELECT doc_id, label, text FROM ({VALID_NEWS_SQL})
QUALIFY row_number() OVER (PARTITION BY label ORDER BY published_at DESC, doc_id DESC) <= 1000
"""

SPLIT_COUNTS_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS n, CAST(floor(count(*) * 0.2 + 0.5) AS BIGINT) AS n_test
FROM ({VALID_NEWS_SQL}) GROUP BY label
"""

ENCODE_NEWS_TOKENS_SQL = f"""
WITH c AS (SELECT doc_id, {_CLEAN_SQL} AS clean FROM ({VALID_NEWS_SQL})),
w AS (SELECT doc_id, CASE WHEN clean = '' THEN []::VARCHAR[] ELSE string_split(clean, ' ') END AS words FROM c),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY token) + 1 AS INTEGER) AS id
  FROM (SELECT DISTINCT unnest(words) AS token FROM w)
),
heads AS (SELECT doc_id, words, unnest(range(1, least(len(words), 16) + 1)) AS pos FROM w),
mapped AS (
  SELECT h.doc_id, h.pos, v.id FROM heads h JOIN vocab v ON v.token = h.words[h.pos]
),
lists AS (SELECT doc_id, list(id ORDER BY pos) AS ids FROM mapped GROUP BY doc_id)
SELECT w.doc_id,
       CAST(coalesce(lists.ids, []) || list_transform(range(0, 16 - len(coalesce(lists.ids, []))), lambda x: 0) AS INTEGER[]) AS ids,
       CAST(len(w.words) AS INTEGER) AS n_tokens
FROM w LEFT JOIN lists USING (doc_id)
"""

NEXT_CHAR_WINDOWS_SQL = """
WITH d AS (
  SELECT doc_id,
    regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(
      coalesce(title, '') || ' ' || coalesce(body, ''), '[\\t\\n\\r]', '', 'g')),
      'https?://[^ \\t\\n\\r\\f\\x0B]*', '', 'g'), '[^ \\t\\n\\r\\f\\x0B]*@', '', 'g'),
      '[^\\x20-\\x7E]', '', 'g') AS t
  FROM (SELECT DISTINCT ON (doc_id) * FROM news_docs)
),
vocab AS (SELECT ch, CAST(row_number() OVER (ORDER BY ch) - 1 AS INTEGER) AS id
          FROM (SELECT DISTINCT unnest(string_split(t, '')) AS ch FROM d)),
chunks AS (SELECT doc_id, t, unnest(range(0, length(t) // 101)) AS chunk FROM d),
chars AS (SELECT doc_id, chunk, unnest(range(0, 101)) AS k, t FROM chunks),
ided AS (SELECT c.doc_id, c.chunk, c.k, v.id FROM chars c JOIN vocab v
         ON v.ch = substring(c.t, c.chunk * 101 + c.k + 1, 1))
SELECT doc_id, CAST(chunk AS INTEGER) AS chunk,
       list(id ORDER BY k) FILTER (WHERE k < 100) AS x,
       list(id ORDER BY k) FILTER (WHERE k > 0) AS y
FROM ided GROUP BY doc_id, chunk
"""

PUBLISH_NEWS_DOCUMENTS_SQL = f"""
SELECT CAST(1000000 + row_number() OVER (ORDER BY published_at, doc_id) - 1 AS BIGINT) AS pub_id,
       doc_id, 'b1' AS batch,
       {{'meta': {{'source': source, 'lang': lang, 'status': 'new'}},
         'content': {{'title': coalesce(title, ''), 'body': coalesce(body, '')}},
         'labels': {{'timeliness': CAST(timeliness AS INTEGER), 'emotion': CAST(emotion AS INTEGER),
                     'taste': CAST(taste AS INTEGER), 'region': CAST(region AS INTEGER)}}}} AS doc
FROM ({VALID_NEWS_SQL})
"""
