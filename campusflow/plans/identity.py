"""Identity and card reconciliation across the access-control system, the
directory and the student-information system.

The access-control system's users and credentials arrive as landed JSON
pages. People are matched across systems by email (trimmed, lower case) or by
the external id stored on the access account. Where several records compete
for one target, the newest (highest) id wins, so repeated runs are
deterministic. Outgoing changes are produced as request tables with stable
keys; nothing is sent from inside a Spark task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.json_fields import classify_status, json_build
from campusflow.functions.text import code_key, email_key
from campusflow.operators.changes import write_next_version
from campusflow.operators.components import connected_components
from campusflow.operators.relational import outcome_counts, page_after, page_slice
from campusflow.session import stored
from campusflow.sources.landed import (access_credentials, access_users, csv_rows, in_folder,
                                       json_lines, malformed_pages)
from campusflow.sources.sinks import request_outbox
from campusflow.sources.tables import read_table

# Facility code of the campus card readers whose cards are synchronised.
FACILITY = "12"
# Email domain of student accounts.
STUDENT_DOMAIN = "@stu.example.edu"
# Settings of newly created card credentials.
CARD_FORMAT_ID = 2
OUTPUT_ENABLED = True
CREDENTIAL_TYPE_ID = 1
# Value written to the access system's custom field when an external id is set.
FIELD_VALUE = "Student Information System"
# Page size of the access-control listing.
PAGE_SIZE = 1000


def _landed(spark, root):
    return read_table(spark, root, "landed_files")


# ----------------------------------------------------------------- scans

def access_users_scan(spark: SparkSession, root: str) -> DataFrame:
    """Access-control users from landed pages, one row per user id."""
    return access_users(_landed(spark, root))


def access_user_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """User pages that are not valid JSON, rejected whole with the file name."""
    return malformed_pages(in_folder(_landed(spark, root), "api/users"))


def access_credentials_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials from landed pages, one row per credential id."""
    return access_credentials(_landed(spark, root))


def _unlinked_users(spark: SparkSession, root: str) -> DataFrame:
    users = access_users(_landed(spark, root))
    return (users.filter((F.col("status") == "A") & F.col("external_id").isNull())
            .select("user_id", "email", "status"))


def access_users_page(spark: SparkSession, root: str, offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """One page of active users without an external id, by user id."""
    return page_slice(_unlinked_users(spark, root), [F.col("user_id")], offset, limit)


def access_users_page_after(spark: SparkSession, root: str, after_user_id: int | None = None,
                            limit: int = PAGE_SIZE) -> DataFrame:
    """The next page after the last user id seen, for walking every page at equal cost."""
    return page_after(_unlinked_users(spark, root), "user_id", after_user_id, limit)


# ----------------------------------------------------------------- cards

def facility_credentials(files: DataFrame, facility: str = FACILITY) -> DataFrame:
    return access_credentials(files).filter(F.col("facility_code") == F.lit(facility))


def winners_by_email(creds: DataFrame) -> DataFrame:
    """Per normalised email, the highest credential id and how many compete."""
    return (creds.withColumn("email", email_key("email")).filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.max_by(F.struct("credential_id", "card_id"), F.col("credential_id")).alias("w"),
                 F.count(F.lit(1)).alias("credentials"))
            .select("email", "w.credential_id", "w.card_id", "credentials"))


def directory_by_email(directory: DataFrame) -> DataFrame:
    """The directory account updated for each email: the lowest account name."""
    return (directory.withColumn("email", email_key("mail")).filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.min_by(F.struct("samaccountname", "pager"), F.col("samaccountname")).alias("d"))
            .select("email", "d.samaccountname", "d.pager"))


def build_directory_updates(creds: DataFrame, directory: DataFrame) -> DataFrame:
    return (winners_by_email(creds).join(directory_by_email(directory), "email", "inner")
            .select("samaccountname", "email", "credential_id",
                    F.col("pager").alias("old_pager"), F.col("card_id").alias("new_pager")))


def build_directory_misses(creds: DataFrame, directory: DataFrame) -> DataFrame:
    return (winners_by_email(creds).join(directory_by_email(directory).select("email"), "email", "left_anti")
            .select("email", "credential_id", "card_id"))


def winners_by_external_id(creds: DataFrame) -> DataFrame:
    """Per person id named by the credential's external id, the highest credential id."""
    usable = creds.filter(F.col("external_id").isNotNull() & (F.trim("external_id") != ""))
    return (usable.withColumn("id_num", F.trim("external_id").try_cast("bigint"))
            .filter(F.col("id_num").isNotNull())
            .groupBy("id_num")
            .agg(F.max_by(F.struct("credential_id", "card_id"), F.col("credential_id")).alias("w"))
            .select("id_num", "w.credential_id", "w.card_id"))


def build_prox_updates(creds: DataFrame, people: DataFrame) -> DataFrame:
    return (winners_by_external_id(creds).join(people.select("id_num", "prox_id"), "id_num", "inner")
            .select("id_num", "credential_id", F.col("prox_id").alias("old_prox_id"),
                    F.col("card_id").alias("new_prox_id")))


def apply_directory_updates(directory: DataFrame, updates: DataFrame) -> DataFrame:
    """Next version of the directory snapshot with pagers replaced; no rows added."""
    new = updates.select("samaccountname", F.col("new_pager").alias("_new"), F.lit(True).alias("_hit"))
    return (directory.join(new, "samaccountname", "left")
            .withColumn("pager", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("pager")))
            .select(*directory.columns))


def apply_prox_updates(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Next version of the people table with card numbers replaced; never inserts."""
    new = updates.select("id_num", F.col("new_prox_id").alias("_new"), F.lit(True).alias("_hit"))
    return (people.join(new, "id_num", "left")
            .withColumn("prox_id", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("prox_id")))
            .select(*people.columns))


def card_sync_directory(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """Directory accounts whose pager takes the newest facility card of their email."""
    return build_directory_updates(facility_credentials(_landed(spark, root), facility),
                                   read_table(spark, root, "directory_users"))


def card_sync_directory_misses(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """Card holders whose email has no directory account."""
    return build_directory_misses(facility_credentials(_landed(spark, root), facility),
                                  read_table(spark, root, "directory_users"))


def card_sync_prox_id(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """People whose card field takes the newest facility card of their external id."""
    return build_prox_updates(facility_credentials(_landed(spark, root), facility),
                              read_table(spark, root, "name_master"))


def card_sync(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """The hourly sync's work list: every facility credential with its email and external id."""
    creds = facility_credentials(_landed(spark, root), facility)
    return creds.select("credential_id", "email", F.col("card_id").alias("PROX_ID"),
                        F.col("external_id").alias("ID_NUM"))


def run_card_sync(spark: SparkSession, root: str, facility: str = FACILITY) -> dict:
    """All outputs of one sync run as DataFrames: the next directory and people
    versions, the misses and the attempted-update counts."""
    files = _landed(spark, root)
    creds = facility_credentials(files, facility)
    directory = read_table(spark, root, "directory_users")
    people = read_table(spark, root, "name_master")
    dir_updates = build_directory_updates(creds, directory)
    prox_updates = build_prox_updates(creds, people)
    counts = (dir_updates.select(F.lit("directory_pager").alias("target"))
              .unionByName(prox_updates.select(F.lit("prox_id").alias("target")))
              .groupBy("target").agg(F.count(F.lit(1)).alias("attempted")))
    return {
        "directory_next": apply_directory_updates(directory, dir_updates),
        "people_next": apply_prox_updates(people, prox_updates),
        "directory_misses": build_directory_misses(creds, directory),
        "attempted": counts,
    }


def write_card_sync(spark: SparkSession, root: str, out_root: str, facility: str = FACILITY) -> dict:
    """Run the sync and store its results under ``out_root``.

    The directory snapshot and the people table each get a new version (the
    versions being read stay untouched); the misses are written as a report.
    Returns the written paths and the attempted-update counts.
    """
    run = run_card_sync(spark, root, facility)
    base = out_root.rstrip("/")
    return {
        "directory_users": write_next_version(spark, run["directory_next"], f"{base}/directory_users"),
        "name_master": write_next_version(spark, run["people_next"], f"{base}/name_master"),
        "directory_misses": write_next_version(spark, run["directory_misses"], f"{base}/directory_misses"),
        "attempted": {r["target"]: r["attempted"] for r in run["attempted"].collect()},
    }


def blank_external_ids(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """Facility credentials whose account has no usable external id."""
    creds = facility_credentials(_landed(spark, root), facility)
    reason = (F.when(F.col("external_id").isNull(), F.lit("null"))
              .when(F.trim("external_id") == "", F.lit("blank")))
    return (creds.select("credential_id", "user_id", "email", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def latest_card_per_email(spark: SparkSession, root: str, facility: str = FACILITY) -> DataFrame:
    """Each email's newest facility credential and how many it has."""
    return winners_by_email(facility_credentials(_landed(spark, root), facility))


def card_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of landed card CSV files, card numbers kept as text."""
    files = in_folder(_landed(spark, root), "cards/incoming")
    rows = csv_rows(files, columns=["email", "Card ID", "Card Type"],
                    keep=("file_id", "file_name"))
    return rows.select("file_name", "email", F.col("Card ID").alias("card_id"),
                       F.col("Card Type").alias("card_type"))


def ends_with_domain(col, domain: str):
    return F.lower(F.trim(col)).endswith(domain.lower())


def card_provision(spark: SparkSession, root: str, domain: str = STUDENT_DOMAIN,
                   facility: str = FACILITY, card_format_id: int = CARD_FORMAT_ID,
                   output_enabled: bool = OUTPUT_ENABLED,
                   credential_type_id: int = CREDENTIAL_TYPE_ID) -> DataFrame:
    """One credential-creation request per (card row, active student account) pair."""
    files = _landed(spark, root)
    accounts = (access_users(files)
                .filter((code_key("status") == "A") & ends_with_domain(F.col("email"), domain))
                .select("user_id", email_key("email").alias("k")))
    cards = card_file_rows(spark, root).select("card_id", email_key("email").alias("k"))
    body = json_build(F.struct(
        F.struct(F.struct(F.col("card_id").alias("cardId"), F.lit(facility).alias("facilityCode")).alias("fields"),
                 F.lit(card_format_id).alias("cardFormatId"),
                 F.lit(output_enabled).alias("isOutputEnabled")).alias("card"),
        F.lit(credential_type_id).alias("credentialTypeId")))
    return cards.join(accounts, "k", "inner").select("user_id", "card_id", body.alias("body"))


def card_provision_requests(spark: SparkSession, root: str) -> DataFrame:
    """The provisioning requests with a stable request key, ready to write."""
    return request_outbox(card_provision(spark, root), "POST", ["user_id", "card_id", "body"])


def card_revoke(spark: SparkSession, root: str, domain: str = STUDENT_DOMAIN) -> DataFrame:
    """One delete request per credential of a student-domain account, any status."""
    creds = access_credentials(_landed(spark, root))
    return (creds.filter(ends_with_domain(F.col("email"), domain))
            .select("credential_id", "user_id", "email"))


def card_revoke_requests(spark: SparkSession, root: str, domain: str = STUDENT_DOMAIN) -> DataFrame:
    """The delete requests with a stable request key, ready to write."""
    return request_outbox(card_revoke(spark, root, domain), "DELETE", ["user_id", "credential_id"])


# ------------------------------------------------------------- identities

def person_by_email(people: DataFrame) -> DataFrame:
    """Per normalised email the person with the highest id, and their title."""
    return (people.withColumn("k", email_key("email_address")).filter(F.col("k").isNotNull())
            .groupBy("k").agg(F.max_by(F.struct("id_num", "title"), F.col("id_num")).alias("p"))
            .select("k", "p.id_num", F.col("p.title").alias("person_title")))


def backfill_candidates(files: DataFrame) -> DataFrame:
    return (access_users(files).filter((F.col("status") == "A") & F.col("external_id").isNull())
            .withColumn("k", email_key("email")))


def external_id_backfill(spark: SparkSession, root: str, field_value: str = FIELD_VALUE) -> DataFrame:
    """Two update requests per matched user: external id and title, then the custom field."""
    matched = backfill_candidates(_landed(spark, root)).join(
        person_by_email(read_table(spark, root, "name_master")), "k", "inner")
    user_patch = json_build(F.struct(F.col("id_num").cast("string").alias("externalId"),
                                     F.col("person_title").alias("title")))
    field_patch = json_build(F.struct(F.lit(field_value).alias("value")))
    return matched.select("user_id", F.explode(F.array(
        F.struct(F.lit("user_patch").alias("kind"), F.lit(1).alias("request_order"), user_patch.alias("body")),
        F.struct(F.lit("field_patch").alias("kind"), F.lit(2).alias("request_order"), field_patch.alias("body")),
    )).alias("r")).select("user_id", "r.kind", "r.request_order", "r.body")


def external_id_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's update requests with a stable request key, ready to write."""
    return request_outbox(external_id_backfill(spark, root), "PATCH", ["user_id", "kind", "body"])


def external_id_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Backfill candidates whose email matches no person."""
    cands = backfill_candidates(_landed(spark, root))
    known = person_by_email(read_table(spark, root, "name_master")).select("k")
    return (cands.join(known, "k", "left_anti")
            .select("user_id", "email",
                    F.when(F.col("k").isNull(), F.lit("no_email")).otherwise(F.lit("no_match")).alias("reason")))


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """People records sharing one normalised email."""
    people = read_table(spark, root, "name_master").withColumn("email", email_key("email_address"))
    return (people.filter(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count_distinct("id_num").alias("people"),
                 F.array_sort(F.collect_set("id_num")).alias("ids"),
                 F.max("id_num").alias("winner"))
            .filter(F.col("people") >= 2))


def people_system_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Where each normalised email occurs: people, directory, access control."""
    people = read_table(spark, root, "name_master").select(
        email_key("email_address").alias("email"), F.lit(1).alias("p"), F.lit(0).alias("d"),
        F.lit(0).alias("a"), "id_num")
    directory = read_table(spark, root, "directory_users").select(
        email_key("mail").alias("email"), F.lit(0).alias("p"), F.lit(1).alias("d"), F.lit(0).alias("a"),
        F.lit(None).cast("bigint").alias("id_num"))
    users = access_users(_landed(spark, root)).select(
        email_key("email").alias("email"), F.lit(0).alias("p"), F.lit(0).alias("d"), F.lit(1).alias("a"),
        F.lit(None).cast("bigint").alias("id_num"))
    allrows = people.unionByName(directory).unionByName(users).filter(F.col("email").isNotNull())
    return allrows.groupBy("email").agg(
        (F.max("p") == 1).alias("in_people"), (F.max("d") == 1).alias("in_directory"),
        (F.max("a") == 1).alias("in_access"), F.count_distinct("id_num").alias("people_ids"))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Attempted, succeeded, duplicate and failed requests per kind from landed responses."""
    lines = json_lines(in_folder(_landed(spark, root), "api/responses"),
                       "struct<request_key: string, kind: string, status_code: int>")
    return outcome_counts(lines.withColumn("outcome", classify_status("kind", "status_code")),
                          "kind", "outcome")


# ----------------------------------------------------- accounts tied together

def build_identity_groups(people: DataFrame, directory: DataFrame, users: DataFrame) -> DataFrame:
    """Records of the three systems, grouped where a chain of shared emails or ids ties them together.

    Every record with a key is linked to the smallest record with that key, so a mailbox
    shared by many accounts gives one link for each of them and not one for each pair.
    """
    def records(df: DataFrame, system: str, key: str, email: str, *more) -> DataFrame:
        name = F.concat(F.lit(f"{system}:"), F.col(key).cast("string"))
        return df.select(name.alias("record"), F.lit(system).alias("system"), F.col(key).cast("string").alias("record_id"),
                         email_key(email).alias("email"), *more)

    person_id = F.trim("external_id").try_cast("bigint")
    known = (records(people, "people", "id_num", "email_address", F.col("id_num").alias("person"))
             .unionByName(records(directory, "directory", "samaccountname", "mail", F.lit(None).cast("bigint").alias("person")))
             .unionByName(records(users, "access", "user_id", "email", person_id.alias("person"))))
    known = stored(known, "identity-records")
    mailboxes = known.filter("email IS NOT NULL").groupBy("email").agg(F.min("record").alias("other"))
    owners = known.filter("system = 'people'").select("person", F.col("record").alias("other"))
    links = (known.join(mailboxes, "email").select("record", "other")
             .union(known.filter("system = 'access' AND person IS NOT NULL").join(owners, "person").select("record", "other")))
    groups = connected_components(links).withColumnsRenamed({"node": "record", "component": "found"})
    placed = (known.select("record", "system", "record_id").distinct().join(groups, "record", "left")
              .select("system", "record_id", F.coalesce("found", "record").alias("group_id")))
    sizes = placed.groupBy("group_id").agg(*[F.count_if(F.col("system") == system).alias(name) for system, name in
                                             (("people", "people"), ("directory", "directory_accounts"), ("access", "access_accounts"))])
    return placed.join(sizes, "group_id").select("system", "record_id", "group_id", "people", "directory_accounts", "access_accounts")


def identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """People, directory accounts and access accounts that shared emails or ids tie together, to find mixed-up accounts."""
    return build_identity_groups(read_table(spark, root, "name_master"), read_table(spark, root, "directory_users"),
                                 access_users(_landed(spark, root)))
