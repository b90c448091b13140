"""Housing roster reports.

A student appears on a session's housing report when they are an active
student, hold a roster entry for the session, and have an undergraduate term
record for it that is neither missing its status nor dropped. Sessions are the
year and term codes run together (``2024FA``); codes compare without case or
trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.text import code_key
from campusflow.operators.relational import string_agg
from campusflow.sources.sinks import csv_sink
from campusflow.sources.tables import read_table

HOUSING_SESSION = "2024FA"

# Column labels of the housing report file.
HOUSING_HEADERS = {"id_number": "ID Number", "first_name": "First Name", "last_name": "Last Name",
                   "email_address": "Email Address", "class_code": "Class Code", "location": "Location",
                   "session_code": "Session Code", "room": "Room", "meal_plan": "Meal Plan", "sports": "Sports"}


def session_key(yr="yr_cde", trm="trm_cde"):
    return F.concat(code_key(yr), code_key(trm))


def sports_lists(student_terms: DataFrame, keys: list) -> DataFrame:
    """Sorted, comma-separated athletics entries per key; NULL when there are none."""
    return string_agg(student_terms, keys, F.col("sports"), ", ")


def build_housing_report(people: DataFrame, roster: DataFrame, terms: DataFrame, session: str) -> DataFrame:
    key = session.upper().rstrip()
    st = terms.filter(session_key() == key)
    qualifying = (st.filter((code_key("div_cde") == "UG") & F.col("transaction_sts").isNotNull()
                            & (code_key("transaction_sts") != "D"))
                  .select("id_num").distinct())
    sports = sports_lists(st, ["id_num"])
    rows = (roster.filter(code_key("sess_cde") == key)
            .select(F.col("student_id_num").alias("id_num"), "sess_cde", "room", "meal_plan")
            .join(qualifying, "id_num", "left_semi")
            .join(people.filter(F.col("is_active_student")), "id_num", "inner")
            .join(sports, "id_num", "left"))
    return (rows.select(F.col("id_num").alias("id_number"), "first_name", "last_name", "email_address",
                        F.col("class_cde").alias("class_code"), F.col("loc_cde").alias("location"),
                        F.col("sess_cde").alias("session_code"), "room", "meal_plan", "sports")
            .distinct().orderBy(F.asc_nulls_first("last_name")))


def write_housing_report(spark: SparkSession, root: str, out_path: str, session: str = HOUSING_SESSION) -> str:
    """Write the housing report as CSV with the report's column labels, ordered by last name."""
    return csv_sink(housing_report(spark, root, session), out_path,
                    order_by=[F.asc_nulls_first("last_name")], headers=HOUSING_HEADERS)


def housing_report(spark: SparkSession, root: str, session: str = HOUSING_SESSION) -> DataFrame:
    """Active undergraduates housed in a session, with room, meal plan and sports."""
    return build_housing_report(read_table(spark, root, "name_master"),
                                read_table(spark, root, "housing_roster"),
                                read_table(spark, root, "student_terms"), session)


def housing_sports_lists(spark: SparkSession, root: str) -> DataFrame:
    """Athletics list per student and session over all term records."""
    terms = read_table(spark, root, "student_terms").withColumn(
        "session", F.concat(F.col("yr_cde"), F.col("trm_cde")))
    return sports_lists(terms, ["id_num", "session"])


def housing_without_term(spark: SparkSession, root: str) -> DataFrame:
    """Roster entries whose session has no term record for the student."""
    roster = read_table(spark, root, "housing_roster")
    terms = read_table(spark, root, "student_terms").select(
        F.col("id_num").alias("student_id_num"), session_key().alias("k")).distinct()
    return (roster.withColumn("k", code_key("sess_cde"))
            .join(terms, ["student_id_num", "k"], "left_anti")
            .select("student_id_num", "session_goid", "sess_cde", "room"))
