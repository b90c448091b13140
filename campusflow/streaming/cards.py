"""Card numbers kept current as credential pages arrive, in any order.

The latest copy of each credential is a streaming aggregation: Spark's state
store keeps one copy per credential id across micro-batches, so a micro-batch
costs what its own pages cost, not the size of the whole state. The current
cards are read from that same state, as of the last finished micro-batch, so a
read costs the same after one micro-batch or many thousands. They are picked per
person from the latest copies, so a card that moved to another facility or person
no longer counts for the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.versions import file_system
from campusflow.plans.identity import FACILITY, build_prox_updates
from campusflow.session import work_dir
from campusflow.sources.landed import CREDENTIAL_RECORD, in_folder, page_records
from campusflow.sources.tables import read_table
from campusflow.streaming.sources import table_stream

COPY = "credential_id bigint, card_id string, facility_code string, external_id string, modified_at timestamp_ntz, file_id bigint, pos int"


def credential_copies(pages: DataFrame) -> DataFrame:
    """Every credential copy found in these pages."""
    recs = page_records(in_folder(pages, "api/credentials"), CREDENTIAL_RECORD)
    return recs.select(F.col("r.id").alias("credential_id"), F.col("r.card.cardId").alias("card_id"),
                       F.col("r.card.facilityCode").alias("facility_code"), F.col("r.user.externalId").alias("external_id"),
                       "modified_at", "file_id", F.col("pos").cast("int").alias("pos"))


def latest_copies(copies: DataFrame) -> DataFrame:
    """One row per credential: its copy from the latest page (page time, then file, then position)."""
    copy = F.struct(*[c for c in copies.columns if c != "credential_id"])
    return (copies.groupBy("credential_id").agg(F.max_by(copy, F.struct("modified_at", "file_id", "pos")).alias("c"))
            .select("credential_id", "c.*"))


def kept_copies(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest copy of every credential, from the state of the stream with this checkpoint folder."""
    commits, fs = file_system(spark, f"{checkpoint}/commits")
    if not fs.exists(commits) or not any(f.getPath().getName().isdigit() for f in fs.listStatus(commits)):
        return spark.createDataFrame([], COPY)
    state = spark.read.format("statestore").load(checkpoint)
    copy = state.schema["value"].dataType[0].name  # the copy; beside it stands what it was compared by
    return state.select("key.credential_id", f"value.{copy}.*")


def current_cards(spark: SparkSession, checkpoint: str, people: DataFrame, facility: str = FACILITY) -> DataFrame:
    """Per person in ``people``, the highest credential at the facility among the latest copies."""
    creds = kept_copies(spark, checkpoint).filter(F.col("facility_code") == F.lit(facility))
    return build_prox_updates(creds, people).select("id_num", "credential_id", F.col("new_prox_id").alias("prox_id"))


def run_card_stream(stream: DataFrame, checkpoint: str):
    """Take in the credential pages that are available; the result is the stream's state under ``checkpoint``."""
    query = (latest_copies(credential_copies(stream)).writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def card_sync_stream(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """Stream landed pages through the card-field sync and return the current cards."""
    checkpoint = work_dir(spark, "card_stream")
    run_card_stream(table_stream(spark, root, "landed_files"), checkpoint)
    return current_cards(spark, checkpoint, read_table(spark, root, "name_master"), facility)
