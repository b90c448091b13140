"""Follow up the requests sent to the access-control system.

Responses land as JSON lines with the key and kind of the request they answer. A request is
done once any response succeeded, whatever arrives before or after it. A request book
keeps every request with its state, so that those that failed can be offered again and
finished ones never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.json_fields import classify_status
from campusflow.operators.versions import VersionedTable
from campusflow.plans.identity import card_provision_requests, card_revoke_requests, external_id_backfill_requests
from campusflow.sources.landed import in_folder
from campusflow.sources.tables import read_table

RESPONSES = "api/responses"
#: States from the least to the most settled; a request never goes back.
STATES = ["waiting", "failed", "duplicate", "done"]
BOOK = "request_key string, method string, kind string, user_id long, credential_id long, body string, state string"


def response_lines(files: DataFrame) -> DataFrame:
    """Each non-blank line of the response files with its request_key, kind and status_code, or the reason it has none."""
    lines = (in_folder(files, RESPONSES).select("file_id", F.posexplode(F.split("content", r"\r?\n")).alias("line_no", "line"))
             .filter(F.trim("line") != "").withColumn("v", F.try_parse_json("line")))

    def field(name: str, kind: str) -> Column:
        value = F.try_variant_get("v", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get("v", f"$.{name}", kind.lower()))

    read = lines.select("file_id", (F.col("line_no") + 1).alias("line_no"), "line", "v", field("request_key", "STRING").alias("request_key"),
                        field("kind", "STRING").alias("kind"), field("status_code", "BIGINT").alias("status_code"))
    reason = F.when(F.col("v").isNull(), "not_json")
    for name in ("request_key", "kind", "status_code"):
        reason = reason.when(F.col(name).isNull(), f"no_{name}")
    return read.withColumn("reason", reason).drop("v")


def settled(responses: DataFrame) -> DataFrame:
    """One row for each request that readable ``responses`` answer: their number and the state they leave it in."""
    outcome = classify_status("kind", "status_code")
    state = (F.when(F.bool_or(outcome == "ok"), "done").when(F.bool_or(outcome == "duplicate"), "duplicate").otherwise("failed"))
    return (responses.filter(F.col("reason").isNull()).groupBy("request_key", "kind")
            .agg(F.count(F.lit(1)).alias("responses"), state.alias("state")))


def request_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Responses and state of every request that the landed responses answer."""
    return settled(response_lines(read_table(spark, root, "landed_files")))


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Response lines that cannot be read, with the reason."""
    found = response_lines(read_table(spark, root, "landed_files")).filter(F.col("reason").isNotNull())
    return found.select("file_id", "line_no", "line", "reason")


def outgoing(spark: SparkSession, root: str) -> DataFrame:
    """The requests that card provisioning, card revocation and the external-id backfill want to send now."""
    parts = [card_provision_requests(spark, root).withColumn("kind", F.lit("card_post")),
             card_revoke_requests(spark, root).withColumn("kind", F.lit("credential_delete")), external_id_backfill_requests(spark, root)]
    missing = {"credential_id": F.lit(None).cast("long"), "body": F.lit(None).cast("string")}
    aligned = [p.withColumns({k: v for k, v in missing.items() if k not in p.columns}) for p in parts]
    columns = [c.split()[0] for c in BOOK.split(", ")][:-1]
    return aligned[0].select(columns).unionByName(aligned[1].select(columns)).unionByName(aligned[2].select(columns))


class RequestBook:
    """All requests ever stored under ``root`` with their states; each change is a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, VersionedTable(spark, root)

    def read(self) -> DataFrame:
        return self.table.read() if self.table.versions() else self.spark.createDataFrame([], BOOK)

    def to_send(self) -> DataFrame:
        """Requests to offer: those that failed or have no response yet."""
        return self.read().filter(F.col("state").isin("waiting", "failed"))

    def unmatched(self, responses: DataFrame) -> DataFrame:
        """Requests that ``responses`` answer although they were never stored."""
        return settled(responses).join(self.read(), ["request_key", "kind"], "left_anti")

    def update(self, requests: DataFrame, responses: DataFrame) -> int:
        """Add new ``requests`` as waiting and settle all by ``responses``; returns the version.

        Requests and responses may come again in later updates. Equal requests are one.
        """
        last = (self.table.versions() or [0])[-1]
        known = self.read().unionByName(requests.withColumn("state", F.lit("waiting")))
        found = settled(responses).select("request_key", "kind", F.col("state").alias("answered"))
        rank = lambda state: F.array_position(F.array(*map(F.lit, STATES)), F.coalesce(state, F.lit("waiting")))
        keys = ["request_key", "kind"]
        one = known.groupBy(*keys).agg(*[F.max_by(c, rank(F.col("state"))).alias(c) for c in known.columns if c not in keys])
        better = F.when(rank(F.col("answered")) > rank(F.col("state")), F.col("answered")).otherwise(F.col("state"))
        return self.table.write(one.join(found, keys, "left").withColumn("state", better).select(*known.columns), last, "update")


def follow_up_requests(spark: SparkSession, root: str, book_root: str) -> int:
    """Store today's outgoing requests in the book under ``book_root`` and settle all by the landed responses."""
    return RequestBook(spark, book_root).update(outgoing(spark, root), response_lines(read_table(spark, root, "landed_files")))
