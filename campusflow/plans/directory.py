"""Directory reports: group contact lists and group sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.sinks import csv_sink
from campusflow.sources.tables import read_table

CONTACT_GROUP = "All Staff"

# Column labels of the contact list file.
CONTACT_HEADERS = {"name": "Name", "title": "Title", "department": "Department",
                   "office_location": "Office Location", "email": "Email", "phone_number": "Phone Number"}


def group_members(directory: DataFrame, group: str) -> DataFrame:
    """Direct members of a group (names compared without case)."""
    g = group.lower()
    return directory.filter(F.exists("memberof", lambda x: F.lower(x) == F.lit(g)))


def contact_list(spark: SparkSession, root: str, group: str = CONTACT_GROUP) -> DataFrame:
    """Six directory attributes of a group's members, sorted by name."""
    members = group_members(read_table(spark, root, "directory_users"), group)
    return (members.select(F.col("displayname").alias("name"), "title", "department",
                           F.col("physicaldeliveryofficename").alias("office_location"),
                           F.col("mail").alias("email"), F.col("telephonenumber").alias("phone_number"))
            .orderBy(F.asc_nulls_last("name")))


def write_contact_list(spark: SparkSession, root: str, out_path: str, group: str = CONTACT_GROUP) -> str:
    """Write the contact list as one CSV folder with the file's column labels, sorted by name."""
    return csv_sink(contact_list(spark, root, group), out_path,
                    order_by=[F.asc_nulls_last("name")], headers=CONTACT_HEADERS)


def group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members and enabled members per normalised group name."""
    users = read_table(spark, root, "directory_users")
    return (users.select("samaccountname", "enabled", F.explode("memberof").alias("g"))
            .withColumn("group_name", F.lower(F.trim("g"))).filter(F.col("group_name").isNotNull())
            .groupBy("group_name")
            .agg(F.count_distinct("samaccountname").alias("members"),
                 F.count_distinct(F.when(F.col("enabled"), F.col("samaccountname"))).alias("enabled_members")))
