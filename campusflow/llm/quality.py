"""Judge documents by how far their characters and common words stray from known languages.

Ordinary text of a language uses letters, marks and its most common words in steady
proportions. A document's two histograms, over character classes and over common
words, are compared with those of each language by Jensen-Shannon distance (0 for
equal, 1 for disjoint), and the nearest language counts. The references are the mean
histograms of all documents that pass the base rules, per language. Short documents are
held to a wider limit, since their histograms are rough.

All work is done with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import stored

SPACE = r"[ \t-\r]"
SYMBOL = r"[#*$%&|<>]"
CHARACTERS = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[.,;:!?'\"()-]"}
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "fr": ["de", "la", "le", "les", "et", "des", "en", "un"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se"],
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
#: Largest distances of kept documents, and what short ones are allowed times these.
FARTHEST_CHARACTERS, SHORT_CHARACTERS = 0.2, 1.6
FARTHEST_WORDS, SHORT_WORDS = 0.22, 1.2
SHORT = 150


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the array."""
    def starts(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda w: w["i"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    hashed = lambda all_words: F.transform(F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0))),
                                           lambda w, i: F.struct(F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("h"), i.alias("i")))
    return _with(_with(_with(words, lambda w: F.sort_array(hashed(w))), starts), covered)


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]")))
    rows = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"))
    lowered = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(WORDS))
    counts = lambda found: F.transform(F.array(*map(F.lit, WORDS)), lambda k: F.size(F.filter(found, lambda w: w == k)))
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        *[F.regexp_count("text", F.lit(p)).alias(f"chars_{k}") for k, p in CHARACTERS.items()], _with(lowered, counts).alias("common"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _histograms(rows: DataFrame) -> DataFrame:
    """Adds the shares of character classes (of word characters) and of common words (of words)."""
    classes = [F.col(f"chars_{k}") for k in CHARACTERS] + [F.col("n_symbols")]
    rest = F.greatest(F.col("word_chars") - reduce(Column.__add__, classes), F.lit(0))
    total = F.aggregate("common", F.lit(0), lambda a, n: a + n)
    return (rows.withColumn("characters", F.array(*[_share(c, F.col("word_chars")) for c in [*classes, rest]]))
            .withColumn("usual", F.transform(F.concat("common", F.array((F.col("n_words") - total).cast("int"))), lambda n: _share(n, F.col("n_words")))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, 0 to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def language_references(rows: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean histograms of the known languages over the documents that pass the base rules."""
    usable = rows.where(~F.col("base_failed") & F.col("lang").isin(list(COMMON_WORDS)))
    mean = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)]).alias(name)
    found = usable.groupBy("lang").agg(mean("characters", len(CHARACTERS) + 2), mean("usual", len(WORDS) + 1)).collect()
    return {r.lang: (r.characters, r.usual) for r in found}


def judge_quality(docs: DataFrame) -> DataFrame:
    """Quality figures and verdict for each document (doc_id, text, lang).

    Returns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than
    50 words, or over half of them in repeated three-word windows), kept, and the distances to the
    nearest language. Null counts as empty text and fails. A language matters for the references
    alone. Where no document can serve as a reference, the base rules decide.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(_histograms(_measured(docs.select("doc_id", "text", "lang"))).withColumn("base_failed", failed), "quality-figures")
    near = [(divergence(F.col("characters"), F.array(*map(F.lit, c))), divergence(F.col("usual"), F.array(*map(F.lit, u)))) for c, u in language_references(rows).values()]
    lowest = lambda i: F.array_min(F.array(*[x[i] for x in near])) if near else F.lit(0.0)
    judged = rows.withColumn("character_distance", lowest(0)).withColumn("word_distance", lowest(1))
    limit = lambda farthest, short: F.when(F.col("n_words") < SHORT, F.lit(farthest * short)).otherwise(F.lit(farthest))
    usual = (F.col("character_distance") <= limit(FARTHEST_CHARACTERS, SHORT_CHARACTERS)) & (F.col("word_distance") <= limit(FARTHEST_WORDS, SHORT_WORDS))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & usual).alias("kept"),
                         "character_distance", "word_distance")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
