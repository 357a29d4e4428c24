"""Drop lines that repeat across documents.

Every line gets a key: white space stripped at both ends, A-Z lower-cased.
Keys of some length that occur in several documents lose all their lines
except in the document with the smallest id.

How it scales
  * Lines travel as 128-bit hashes; the text itself moves once, when a document
    meets the positions it loses.
  * A line that is in a third of all documents is counted before the shuffle,
    and the join back to its documents can be split by the engine.

Defined cases
  * A null or empty text is one empty line. Its key is too short to be dropped.
  * Rows that repeat an id count as one document. Rows without an id count as
    one document that comes after all others.
  * A document whose lines all go keeps an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import ascii_lower, read_table, saved, text_key

# \z is the very end; $ would also match before a final line separator.
EDGE_SPACE = "^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+\\z"
NO_ID = (1 << 63) - 1


def repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """(doc_id, _text, n_lines, dropped) with the ascending 0-based positions that each
    text loses; only for texts that lose lines. ``_text`` is the text's key."""
    lines = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), text_key(F.col("text")).alias("_text"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .withColumn("key", F.regexp_replace(ascii_lower(F.col("line")), EDGE_SPACE, ""))
        .where(F.length("key") >= min_chars)
        .select("doc", "_text", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = saved(lines, "lines")
    if min_docs == 2:
        spread = lines.groupBy("h1", "h2").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")).where("keeper < last")
    else:
        spread = (
            lines.select("h1", "h2", "doc").distinct().groupBy("h1", "h2")
            .agg(F.min("doc").alias("keeper"), F.count("*").alias("n")).where(F.col("n") >= min_docs)
        )
    # As a table of its own the repeated keys can be joined with a hot line in several tasks.
    spread = saved(spread.select("h1", "h2", "keeper"), "repeated")
    return (
        lines.join(spread, ["h1", "h2"])
        .where("doc <> keeper")
        .groupBy("doc", "_text")
        .agg(F.collect_set("pos").alias("dropped"))
        .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "_text", "dropped")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with the shortened ``text`` and two more columns, ``_n_lines`` and ``_n_dropped``."""
    found = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias("_doc"), "_text", F.col("dropped").alias("_dropped"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    )
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (text_key(docs["text"]) == found["_text"]), "left")
    return joined.withColumn("_lines", lines).select(
        *[kept.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size("_lines").cast("bigint").alias("_n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("_n_dropped"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the lines dropped, and the SHA-256 of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = """
WITH lines AS (
  SELECT doc_id, i AS pos, string_split(coalesce(text, ''), chr(10))[i] AS line
  FROM documents, range(1, 1 + len(string_split(coalesce(text, ''), chr(10)))) AS r(i)
), keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), spread AS (
  SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN spread s USING (key)
)
SELECT doc_id, count(*) AS n_lines, CAST(sum(gone::INT) AS BIGINT) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
