"""Badge-access export for the door-access system.

Students get a badge while the run date lies inside their course envelope:
from three days before their first section starts to the day their last
section ends, over every non-transfer course row (dropped ones and gaps
between courses included). The export lists non-employees who hold a card and
have a course row in a known term, in the access system's import layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import date_shift, ts_lit
from campusflow.functions.text import code_key
from campusflow.operators.joins import with_code_keys
from campusflow.plans.course_feed import COURSE_FEED_AS_OF, envelopes_of
from campusflow.sources.landed import access_credentials
from campusflow.sources.sinks import csv_sink, request_outbox
from campusflow.sources.tables import read_table

# Days before the first section start that a badge becomes valid.
BADGE_LEAD_DAYS = 3
# Fixed fields of the access system's import layout.
REMOTE_UNLOCK = "FALSE"
CARD_TYPE = "SAMPLE"
CARD_FORMAT = "SAMPLE"
USE_FOR_GATEWAY = "TRUE"
FACILITY_CODE = 0

# Column labels of the access system's import file.
BADGE_HEADERS = {"first_name": "First Name", "last_name": "Last Name", "email": "email",
                 "remote_unlock": "Remote unlock", "external_id": "External ID", "card_id": "Card ID",
                 "card_type": "Card Type", "card_format": "Card Format", "use_for_gateway": "Use for gateway",
                 "facility_code": "Facility code"}

TERM_KEY = ("yr_cde", "trm_cde")


def badge_holders(course_hist: DataFrame, section_master: DataFrame, year_terms: DataFrame,
                  as_of, lead_days: int = BADGE_LEAD_DAYS) -> DataFrame:
    """Person ids whose envelope contains ``as_of`` and who have a course row in a known term."""
    at = ts_lit(as_of)
    inside = (envelopes_of(course_hist, section_master)
              .filter(at.between(date_shift(F.col("first_start"), "day", -lead_days), F.col("last_end")))
              .select("id_num"))
    terms = with_code_keys(year_terms, TERM_KEY).select("k_yr_cde", "k_trm_cde")
    termed = (with_code_keys(course_hist, TERM_KEY)
              .join(terms, ["k_yr_cde", "k_trm_cde"], "left_semi").select("id_num"))
    return inside.join(termed, "id_num", "left_semi")


def badge_rows(people: DataFrame, holders: DataFrame) -> DataFrame:
    """Cardholding non-employees among ``holders``, one row each, in the import layout.

    Each person appears once because ``id_num`` is unique in ``people`` and
    the holders only filter it (semi join), so no distinct pass is needed.
    """
    card = F.col("prox_id")
    eligible = people.filter(card.isNotNull() & (F.trim(card) != "")
                             & (code_key("employee_of_colleg") == "N"))
    return eligible.join(holders, "id_num", "left_semi").select(
        "first_name", "last_name", F.lower("email_address").alias("email"),
        F.lit(REMOTE_UNLOCK).alias("remote_unlock"), F.col("id_num").alias("external_id"),
        card.alias("card_id"), F.lit(CARD_TYPE).alias("card_type"), F.lit(CARD_FORMAT).alias("card_format"),
        F.lit(USE_FOR_GATEWAY).alias("use_for_gateway"), F.lit(FACILITY_CODE).alias("facility_code"))


def uncovered_credentials(credentials: DataFrame, people: DataFrame, envelopes: DataFrame, as_of,
                          lead_days: int = BADGE_LEAD_DAYS) -> DataFrame:
    """Credentials of non-employees whose course envelope does not contain ``as_of``, or who have none."""
    inside = ts_lit(as_of).between(date_shift(F.col("first_start"), "day", -lead_days), F.col("last_end"))
    outsiders = people.filter(code_key("employee_of_colleg") == "N").select("id_num")
    return (credentials.withColumn("id_num", F.trim("external_id").try_cast("bigint"))
            .join(outsiders, "id_num", "left_semi").join(envelopes, "id_num", "left")
            .filter(~F.coalesce(inside, F.lit(False)))
            .select("credential_id", "user_id", "id_num", "card_id", "first_start", "last_end"))


def badge_access_expired(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                         lead_days: int = BADGE_LEAD_DAYS) -> DataFrame:
    """Cards of non-employees without courses around the run date, whose door access should end."""
    envelopes = envelopes_of(read_table(spark, root, "course_hist"), read_table(spark, root, "section_master"))
    return uncovered_credentials(access_credentials(read_table(spark, root, "landed_files")),
                                 read_table(spark, root, "name_master"), envelopes, as_of, lead_days)


def badge_access_requests(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Delete requests for the expired access with a stable request key, ready to write."""
    return request_outbox(badge_access_expired(spark, root, as_of), "DELETE", ["user_id", "credential_id"])


def badge_export(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                 lead_days: int = BADGE_LEAD_DAYS) -> DataFrame:
    """The badge import file's rows for one run date, ordered by last name."""
    tables = {n: read_table(spark, root, n)
              for n in ("course_hist", "section_master", "year_terms", "name_master")}
    holders = badge_holders(tables["course_hist"], tables["section_master"], tables["year_terms"],
                            as_of, lead_days)
    return (badge_rows(tables["name_master"], holders)
            .orderBy(F.asc_nulls_first("last_name"), F.asc("external_id")))


def write_badge_import(spark: SparkSession, root: str, out_path: str, as_of=COURSE_FEED_AS_OF,
                       lead_days: int = BADGE_LEAD_DAYS) -> str:
    """Write the badge import file as CSV with the access system's column labels."""
    return csv_sink(badge_export(spark, root, as_of, lead_days), out_path, headers=BADGE_HEADERS)
