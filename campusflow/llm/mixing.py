"""Sample documents so that sources, languages and topics take given shares of the tokens.

Tokens are summed over cells of source, language and topic. Iterative proportional
fitting scales the cells until each of the three marginals has its target share, and
a document is taken as often as its cell's ratio of fitted to present tokens says:
below one by chance, above one repeatedly. Cells and marginals are tables, so every
category has a target of its own, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from campusflow.llm.spans import slices, word_counts
from campusflow.session import stored

MISSING = "(none)"
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 0.7}
KEPT = 0.6
#: Cells are few beside documents. Few files let Spark see that their table is small and send it to the documents.
CELL_FILES = 16


def text_topics(texts: pa.Array) -> pa.Array:
    """A coarse topic from what each text contains: legal notices, contact details, tables or prose."""
    has = lambda *marks: reduce(pc.or_, [pc.match_substring(texts, m) for m in marks])
    return pc.case_when(pc.make_struct(has("icensed under", "opyright", "ights reserved"), pc.match_substring_regex(texts, "[A-Za-z0-9]@[A-Za-z0-9]"), has(" | ")),
                        "legal", "contact", "table", "prose")


def with_shares(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``cells`` (source, lang, topic, n) with the target share of each of their three categories.

    A column without targets aims at a power of its present totals, which lifts small
    categories. Categories that the targets leave out divide what remains by their
    present totals. Cells without tokens or with a target of zero are left out, and what
    the targets give to categories without cells is spread over the others.
    """
    found = cells.where("n > 0")
    for name, power in TEMPER.items():
        present = found.groupBy(name).agg(F.sum("n").alias("total"))
        share = F.pow("total", F.lit(power))
        if given := (targets or {}).get(name):
            named = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"{name} string, given double")
            present = present.join(named, name, "left")
            others = present.where("given is null").agg(F.sum("total")).first()[0] or 1
            share = F.coalesce("given", F.col("total") * F.lit(max(0.0, 1 - sum(given.values())) / others))
        found = stored(found.join(present.select(name, share.alias(f"{name}_share")), name), "mixing-shares")
    found = found.where(" and ".join(f"{name}_share > 0" for name in TEMPER))
    for name in TEMPER:
        total = found.groupBy(name).agg(F.max(f"{name}_share").alias("share")).agg(F.sum("share")).first()[0] or 1
        found = found.withColumn(f"{name}_share", F.col(f"{name}_share") / F.lit(total))
    return found


def rake(cells: DataFrame, rounds: int = 200, within: float = 1e-5) -> DataFrame:
    """Scale the cells of ``with_shares`` until every category has its target share; adds ``fitted``, which sums to 1.

    Ends when no category is off by more than ``within`` of its target. Targets that
    contradict each other (a source in one language only, say) cannot all be met; then
    it ends when the largest miss no longer falls.
    """
    fitted = cells.withColumns({"fitted": F.col("n") / F.lit(cells.agg(F.sum("n")).first()[0] or 1), "off": F.lit(0.0)})
    before = float("inf")
    for _ in range(rounds):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for name in TEMPER:
            have = fitted.groupBy(name).agg(F.sum("fitted").alias("have"))
            factor = F.col(f"{name}_share") / F.col("have")
            fitted = stored(fitted.join(have, name).select(*cells.columns, (F.col("fitted") * factor).alias("fitted"), F.greatest("off", F.abs(1 / factor - 1)).alias("off")), "mixing-fit")
        worst = fitted.agg(F.max("off")).first()[0] or 0.0
        if worst < within or worst > before * (1 - 1e-4):
            break
        before = worst
    return fitted.drop("off")


def _placed(docs: DataFrame) -> DataFrame:
    """One column ``doc`` with the whole row, and the columns that the mixing works on."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.struct_field(batch.column("doc"), "text").fill_null("")
            yield pa.record_batch({"doc": batch.column("doc"), "source": batch.column("source"), "lang": batch.column("lang"), "topic": text_topics(text),
                                   "n_tokens": np.concatenate([np.zeros(0, np.int64), *(word_counts(x.column("text")) for x in slices([pa.record_batch({"text": text})]))])})

    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit(MISSING)).alias("source"), F.coalesce("lang", F.lit(MISSING)).alias("lang"))
    schema = StructType([*rows.schema, StructField("topic", StringType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(place, schema)


def mixed_to_targets(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, kept: float = KEPT, seed: int = 0) -> DataFrame:
    """Each document of ``docs`` (doc_id, text, source, lang) with its probability and how often it is sampled.

    ``targets`` gives token shares by category for any of source, lang and topic. A
    column without targets aims at its tempered present shares, and categories that the
    targets leave out divide the rest (see ``with_shares``). ``kept`` is the size of the sample as a share of all tokens.
    Documents of cells that need more tokens than they have are repeated; a smaller ``kept`` repeats fewer.
    Null sources and languages are a category. Tokens are words between white space;
    documents without any are kept at their cell's rate, too. The choice depends on doc_id
    and ``seed`` alone, so repeated rows go together. Returns columns doc (the row), source,
    lang, topic, n_tokens, probability (of being sampled at all), sampled and copies.
    """
    cells = _placed(docs.select("text", "source", "lang")).groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("n"))
    cells = stored(cells.coalesce(CELL_FILES), "mixing-cells")
    size = kept * (cells.agg(F.sum("n")).first()[0] or 0)
    weights = rake(with_shares(cells, targets)).select("source", "lang", "topic", (F.col("fitted") * F.lit(size) / F.col("n")).alias("weight"))
    drawn = F.pmod(F.xxhash64(F.col("doc.doc_id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    weight = F.coalesce("weight", F.lit(0.0))
    return (_placed(docs).join(weights, ["source", "lang", "topic"], "left")
            .select("doc", "source", "lang", "topic", "n_tokens", F.least(weight, F.lit(1.0)).alias("probability"),
                    (drawn < weight).alias("sampled"), F.ceil(weight - drawn).alias("copies")))


def sampled_to_targets(docs: DataFrame, **options) -> DataFrame:
    """The sampled rows of ``docs``, all columns, each as often as it is sampled."""
    found = mixed_to_targets(docs, **options).where("sampled")
    return found.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Probability and number of copies for every document."""
    found = mixed_to_targets(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled", "copies")
