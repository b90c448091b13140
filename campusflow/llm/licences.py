"""Recognise licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and
spelling. After those are evened out they have one digest, and finding the licence is
a join on it. The whole text of a document is looked up, and so is each of its lines,
since most documents carry a notice and not the text. Lines whose canonical length no
known text has cannot match and are not digested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.licence_texts import KNOWN

#: Lines that name a holder. A wrapped sentence may start a line with "copyright notice" or an item with "(c)"; those stay.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?![\p{L}.,;\"-]|\s+(?:notices?|holders?|owners?|ownership|laws?|licen[cs]es?|statements?|interests?|permissions?|doctrines?"
                  r"|disclaimers?|treaty|resulting|are|is|and|or|on|of|in|if|the\s+(?:software|library|program))\b)"
                  r"|\(c\)(?=[^\n]*\d{4})|©|all rights reserved)[^\n]*$")
#: Spellings that licence texts use for one another, the plain one last.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
             ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("https", "http")]

#: What stands before and after a name that projects fill in, in canonical words. Names have at most 200 characters.
FILLED_IN = [("neither the name of ", " nor the names of its contributors"), ("software is provided by ", " as is and any express"),
             ("in no event shall ", " be liable for any")]


def _words(text: Column) -> Column:
    """Lower-case words with single spaces and the line breaks between them, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))


def _one_spelling(text: Column) -> Column:
    for other, plain in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(plain))
    return text


def _without_names(text: Column) -> Column:
    """Licences name their project or holder in set places; there any name counts as the same."""
    for before, after in FILLED_IN:
        text = F.regexp_replace(text, f"{before}[^\\n]{{1,200}}?{after}", f"{before}x{after}")
    return text


def _joined(words: Column) -> Column:
    """The canonical text of ``_words``: one line in one spelling."""
    return _without_names(_one_spelling(F.trim(F.regexp_replace(words, r"[ \n]+", " "))))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest, length and license_id of the known texts, one row per digest.

    Each text counts as it is and as a single line, where its copyright lines cannot be told apart.
    """
    known = spark.createDataFrame(texts or KNOWN, "license_id string, known_text string")
    known = known.select("license_id", F.explode(F.array("known_text", F.translate("known_text", "\n", " "))).alias("known_text"))
    known = known.select("license_id", _joined(_words(F.col("known_text"))).alias("canonical")).where("canonical != ''")
    return known.groupBy(F.sha2("canonical", 256).alias("digest"), F.length("canonical").alias("length")).agg(F.min("license_id").alias("license_id"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of ``docs`` (doc_id, text) among ``known`` (digest, length, license_id).

    Returns per document doc_id, text_digest, license_id (null unless the whole text is a
    known licence) and notices (sorted ids of the licences that single lines state). Null
    counts as empty text; a text without letters or digits matches nothing. Rows that
    repeat a doc_id each give a row.
    """
    lengths = [r.length for r in known.select("length").distinct().collect()]
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    lines = F.filter(F.split(_without_names(_one_spelling(F.col("words"))), " ?\n ?", -1), lambda x: F.length(x).isin(lengths))
    named = known.select("digest", "license_id")
    rows = words.select("row", "doc_id", F.sha2(_joined(F.col("words")), 256).alias("text_digest"), F.transform(lines, lambda x: F.sha2(x, 256)).alias("lines"))
    found = rows.select("row", "doc_id", "text_digest", F.explode(F.concat(F.array("text_digest"), "lines")).alias("digest"), F.col("lines"))
    found = found.select("row", "doc_id", "text_digest", "digest", F.array_contains("lines", F.col("digest")).alias("in_line")).join(named, "digest", "left")
    whole = F.when(F.col("digest") == F.col("text_digest"), F.col("license_id"))
    return (found.groupBy("row", "doc_id", "text_digest")
            .agg(F.max(whole).alias("license_id"), F.array_sort(F.collect_set(F.when(F.col("in_line"), F.col("license_id")))).alias("notices"))
            .drop("row"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet"), known_digests(spark))
