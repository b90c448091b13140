"""Course-feed extracts for the learning-management system.

Seven extracts describe the sections running around a run date: students,
faculty and staff, courses, terms, sections, enrolments and instructor
assignments. A section is active when it starts no later than ``as_of + lead``
days and ends no earlier than ``as_of - lag`` days. Sections, enrolments and
teaching loads match on (course, year, term) codes compared without case or
trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import ts_lit
from campusflow.functions.text import code_key, concat_skip_null, is_numeric
from campusflow.operators.filters import active_window, contains_instant
from campusflow.operators.joins import SECTION_KEY, key_names, with_code_keys
from campusflow.operators.relational import partition_count
from campusflow.session import stored
from campusflow.sources.tables import read_table

# Run time of the course feed used by the registered queries.
COURSE_FEED_AS_OF = "2024-02-15 08:00:00"
# Grace periods in days: sections starting within LEAD days or ended within LAG days.
LEAD_DAYS = 14
LAG_DAYS = 14
ENROLMENT_LAG_DAYS = 7
# Person id of the placeholder "to be announced" instructor and the mailbox it maps to.
PLACEHOLDER_INSTRUCTOR = 1000002
PLACEHOLDER_MAILBOX = "staff-tba@example.edu"

KEYS = key_names(SECTION_KEY)

# Column labels of each extract's CSV file.
HEADERS = {
    "students": {"first_name": "First Name", "last_name": "Last Name", "email": "Email",
                 "school_id": "School ID"},
    "faculty_and_staff": {"first_name": "First Name", "last_name": "Last Name", "email": "Email",
                          "employee_id": "Employee ID"},
    "courses": {"title": "Title", "parent_academic_unit": "Parent Academic Unit",
                "abbreviation": "Abbreviation"},
    "terms": {"yr_trm_desc": "YR_TRM_DESC", "start_date": "Start Date", "end_date": "End Date"},
    "course_sections": {"title": "Title", "course_id": "Course ID", "section_id": "Section ID",
                        "start_date": "Start Date", "end_date": "End Date",
                        "cross_list_code": "Cross-List Code", "is_primary_course": "Is Primary Course"},
    "student_enrollments": {"section_id": "Section ID", "term": "Term", "email": "Email"},
    "instructor_assignments": {"section_id": "Section ID", "term": "Term", "email": "Email",
                               "role": "Role"},
}


def active_sections_of(sections: DataFrame, as_of, lead: int = LEAD_DAYS, lag: int = LAG_DAYS) -> DataFrame:
    return active_window(sections, "first_begin_dte", "last_end_dte", as_of, lead, lag)


def enrolments(course_hist: DataFrame) -> DataFrame:
    """Enrolment rows that are neither dropped nor withdrawn ('' is not a drop)."""
    return course_hist.filter(F.col("drop_flag").isNull() & F.col("withdrawal_dte").isNull())


def lead_rows(faculty_load: DataFrame) -> DataFrame:
    return faculty_load.filter(code_key("lead_instrctr_flg") == "Y")


def netwk(identifiers: Column) -> Column:
    return F.filter(identifiers, lambda x: code_key(x["identifier_type"]) == "NETWK")


def course_code(sections_cols=None) -> Column:
    """Catalog abbreviation, else its two components run together."""
    return F.coalesce(F.col("formatted_catalog_cde"), concat_skip_null("crs_comp1", "crs_comp2"))


def term_lookup(terms: DataFrame) -> DataFrame:
    """Term descriptions keyed by normalised (year, term); copies collapse to one."""
    return (with_code_keys(terms, ("yr_cde", "trm_cde")).select("k_yr_cde", "k_trm_cde", "yr_trm_desc")
            .dropDuplicates(["k_yr_cde", "k_trm_cde"]))


# ------------------------------------------------------------- builders

def build_students(name_master, course_hist, section_master, faculty_load, as_of) -> DataFrame:
    active = with_code_keys(active_sections_of(section_master, as_of)).select(*KEYS)
    led = active.join(with_code_keys(lead_rows(faculty_load)).select(*KEYS), KEYS, "left_semi")
    ids = (with_code_keys(enrolments(course_hist)).select("id_num", *KEYS)
           .join(led, KEYS, "left_semi").select("id_num"))
    people = name_master.join(ids, "id_num", "left_semi")
    ids_of = netwk(F.col("identifiers"))
    open_ids = F.transform(F.filter(ids_of, lambda x: x["end_dte"].isNull()), lambda x: x["identifier"])
    school_ids = F.when(F.size(ids_of) == 0, F.array(F.col("id_num").cast("string"))).otherwise(open_ids)
    return (people.select("first_name", "last_name", F.col("email_address").alias("email"),
                          F.explode(school_ids).alias("school_id"))
            .distinct().orderBy(F.asc_nulls_first("last_name")))


def build_faculty_staff(name_master, faculty_load, section_master, as_of) -> DataFrame:
    active = with_code_keys(active_sections_of(section_master, as_of)).select(*KEYS)
    teaching = (with_code_keys(faculty_load).select(F.col("instrctr_id_num").alias("id_num"), *KEYS)
                .join(active, KEYS, "left_semi").select("id_num"))
    people = name_master.join(teaching, "id_num", "left_semi")
    relevant = F.filter(netwk(F.col("identifiers")), lambda x: ~is_numeric(x["identifier"]))
    live = F.exists(relevant, lambda x: x["end_dte"].isNull() | (x["end_dte"] >= ts_lit(as_of)))
    return (people.filter((F.size(relevant) == 0) | live)
            .select("first_name", "last_name", F.col("email_address").alias("email"),
                    F.col("id_num").alias("employee_id"))
            .distinct())


def build_courses(section_master, as_of) -> DataFrame:
    return (active_sections_of(section_master, as_of)
            .select(F.col("formatted_course_title").alias("title"),
                    F.col("dept_comp_cde").alias("parent_academic_unit"),
                    course_code().alias("abbreviation"))
            .distinct())


def build_terms(year_terms, as_of) -> DataFrame:
    return (contains_instant(year_terms, "trm_begin_dte", "trm_end_dte", as_of)
            .select("yr_trm_desc", F.col("trm_begin_dte").alias("start_date"),
                    F.col("trm_end_dte").alias("end_date")))


def build_course_sections(section_master, as_of) -> DataFrame:
    parent = code_key("x_listed_parnt_crs")
    active = partition_count(active_sections_of(section_master, as_of), parent, "n")
    crossed = F.col("n") > 1
    return active.select(
        F.rtrim(F.concat(F.col("crs_title"), F.coalesce(F.col("crs_title_2"), F.lit("")))).alias("title"),
        F.rtrim(course_code()).alias("course_id"),
        F.rtrim("formatted_crs_cde").alias("section_id"),
        F.col("first_begin_dte").alias("start_date"),
        F.col("last_end_dte").alias("end_date"),
        F.when(crossed, F.rtrim("x_listed_parnt_crs")).alias("cross_list_code"),
        F.when(code_key("x_listed_section") == "C", F.lit(None).cast("string"))
        .when(crossed, F.lit("P")).alias("is_primary_course"))


def build_student_enrollments(name_master, course_hist, section_master, year_terms, as_of) -> DataFrame:
    active = with_code_keys(active_sections_of(section_master, as_of, LEAD_DAYS, ENROLMENT_LAG_DAYS))
    sections = (active.select(*KEYS, "formatted_crs_cde", "yr_cde", "trm_cde")
                .withColumns({"k_yr_cde": code_key("yr_cde"), "k_trm_cde": code_key("trm_cde")})
                .join(term_lookup(year_terms), ["k_yr_cde", "k_trm_cde"], "left"))
    rows = (with_code_keys(enrolments(course_hist)).select("id_num", *KEYS)
            .join(sections.select(*KEYS, "formatted_crs_cde", "yr_trm_desc"), KEYS, "inner")
            .join(name_master.select("id_num", "email_address"), "id_num", "inner"))
    return rows.select(F.rtrim("formatted_crs_cde").alias("section_id"),
                       F.col("yr_trm_desc").alias("term"),
                       F.col("email_address").alias("email"))


def build_instructor_assignments(section_master, name_master, year_terms, as_of,
                                 placeholder: int = PLACEHOLDER_INSTRUCTOR,
                                 mailbox: str = PLACEHOLDER_MAILBOX) -> DataFrame:
    active = (active_sections_of(section_master, as_of, LEAD_DAYS, ENROLMENT_LAG_DAYS)
              .select("formatted_crs_cde", "lead_instructr_id",
                      code_key("yr_cde").alias("k_yr_cde"), code_key("trm_cde").alias("k_trm_cde")))
    people = name_master.select(F.col("id_num").alias("lead_instructr_id"), "email_address",
                                F.lit(True).alias("_found"))
    rows = (active.join(people, "lead_instructr_id", "left")
            .join(term_lookup(year_terms), ["k_yr_cde", "k_trm_cde"], "left"))
    email = (F.when((F.col("lead_instructr_id") == F.lit(placeholder)) & F.col("_found"), F.lit(mailbox))
             .otherwise(F.col("email_address")))
    return rows.select(F.rtrim("formatted_crs_cde").alias("section_id"),
                       F.col("yr_trm_desc").alias("term"), email.alias("email"),
                       F.lit("Primary Instructor").alias("role"))


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


# ------------------------------------------------------------- queries

def students_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Students enrolled in active sections that have a lead instructor, with their school id."""
    return build_students(*_tables(spark, root, "name_master", "course_hist", "section_master",
                                   "faculty_load"), as_of)


def faculty_staff_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """People teaching an active section, unless all their non-numeric logins have expired."""
    return build_faculty_staff(*_tables(spark, root, "name_master", "faculty_load", "section_master"), as_of)


def courses_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Distinct course titles, departments and catalog codes of active sections."""
    return build_courses(read_table(spark, root, "section_master"), as_of)


def terms_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Terms that contain the run date."""
    return build_terms(read_table(spark, root, "year_terms"), as_of)


def course_sections_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Active sections with trimmed titles and codes and their cross-listing."""
    return build_course_sections(read_table(spark, root, "section_master"), as_of)


def student_enrollments_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Current enrolments with term description and student email (7-day lag)."""
    return build_student_enrollments(*_tables(spark, root, "name_master", "course_hist", "section_master",
                                              "year_terms"), as_of)


def instructor_assignments_extract(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                                   placeholder: int = PLACEHOLDER_INSTRUCTOR,
                                   mailbox: str = PLACEHOLDER_MAILBOX) -> DataFrame:
    """Lead instructor email of each current section (7-day lag)."""
    return build_instructor_assignments(*_tables(spark, root, "section_master", "name_master",
                                                 "year_terms"), as_of, placeholder, mailbox)


def course_feed_extracts(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                         placeholder: int = PLACEHOLDER_INSTRUCTOR, mailbox: str = PLACEHOLDER_MAILBOX) -> dict:
    """The seven extracts for one run date, keyed by file name.

    The active sections are picked once and stored, and all extracts start from them.
    """
    people, history, load, terms = _tables(spark, root, "name_master", "course_hist", "faculty_load", "year_terms")
    sections = stored(active_sections_of(read_table(spark, root, "section_master"), as_of, LEAD_DAYS,
                                         max(LAG_DAYS, ENROLMENT_LAG_DAYS)), "active-sections")
    return {
        "students": build_students(people, history, sections, load, as_of),
        "faculty_and_staff": build_faculty_staff(people, load, sections, as_of),
        "courses": build_courses(sections, as_of),
        "terms": build_terms(terms, as_of),
        "course_sections": build_course_sections(sections, as_of),
        "student_enrollments": build_student_enrollments(people, history, sections, terms, as_of),
        "instructor_assignments": build_instructor_assignments(sections, people, terms, as_of, placeholder, mailbox),
    }


def active_sections(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF,
                    lead_days: int = LEAD_DAYS, lag_days: int = LAG_DAYS) -> DataFrame:
    """Sections active around the run date for a lead and lag in days."""
    return (active_sections_of(read_table(spark, root, "section_master"), as_of, lead_days, lag_days)
            .select("appid", "crs_cde", "yr_cde", "trm_cde", "first_begin_dte", "last_end_dte"))


def cross_list_groups(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Active sections per cross-list parent code, and how many are primaries."""
    active = active_sections_of(read_table(spark, root, "section_master"), as_of)
    primary = F.col("x_listed_section").isNull() | (code_key("x_listed_section") != "C")
    return (active.filter(F.col("x_listed_parnt_crs").isNotNull())
            .groupBy(F.lower(F.rtrim("x_listed_parnt_crs")).alias("parent_code"))
            .agg(F.count(F.lit(1)).alias("sections"), F.count_if(primary).alias("primaries")))


def current_network_ids(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Network logins still open on the run date, flagged when they look numeric."""
    people = read_table(spark, root, "name_master")
    open_ids = F.filter(netwk(F.col("identifiers")),
                        lambda x: x["end_dte"].isNull() | (x["end_dte"] >= ts_lit(as_of)))
    return (people.select("id_num", F.explode(open_ids).alias("x"))
            .select("id_num", F.col("x.identifier").alias("identifier"))
            .distinct()
            .withColumn("numeric", is_numeric("identifier")))


def sections_without_lead(spark: SparkSession, root: str, as_of=COURSE_FEED_AS_OF) -> DataFrame:
    """Active sections lacking a lead instructor, with their current enrolment."""
    section_master, faculty_load, course_hist = _tables(spark, root, "section_master", "faculty_load",
                                                        "course_hist")
    active = with_code_keys(active_sections_of(section_master, as_of))
    no_lead = active.join(with_code_keys(lead_rows(faculty_load)).select(*KEYS), KEYS, "left_anti")
    counts = (with_code_keys(enrolments(course_hist)).groupBy(*KEYS)
              .agg(F.count(F.lit(1)).alias("enrolled")))
    return (no_lead.join(counts, KEYS, "left")
            .select("appid", "crs_cde", "yr_cde", "trm_cde",
                    F.coalesce(F.col("enrolled"), F.lit(0)).cast("bigint").alias("enrolled")))


def enrollment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment rows naming a section that does not exist, per named section."""
    course_hist, section_master = _tables(spark, root, "course_hist", "section_master")
    orphans = with_code_keys(course_hist).join(with_code_keys(section_master).select(*KEYS), KEYS, "left_anti")
    return (orphans.groupBy("crs_cde", "yr_cde", "trm_cde")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id_num").alias("students")))


def envelopes_of(course_hist: DataFrame, section_master: DataFrame) -> DataFrame:
    """Per person, earliest start and latest end over non-transfer course rows.

    Dropped and withdrawn rows count, and so do gaps between courses. One
    aggregate gives both ends, partially aggregated before the shuffle.
    """
    rows = (with_code_keys(course_hist.filter(code_key("trm_cde") != "TR")).select("id_num", *KEYS)
            .join(with_code_keys(section_master).select(*KEYS, "appid", "first_begin_dte", "last_end_dte"),
                  KEYS, "inner"))
    return rows.groupBy("id_num").agg(F.min("first_begin_dte").alias("first_start"),
                                      F.max("last_end_dte").alias("last_end"),
                                      F.count_distinct("appid").alias("sections"))


def enrollment_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Per person, earliest start and latest end over non-transfer course rows."""
    course_hist, section_master = _tables(spark, root, "course_hist", "section_master")
    return envelopes_of(course_hist, section_master)
