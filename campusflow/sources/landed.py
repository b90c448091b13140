"""Files landed by upstream systems, held as rows of ``landed_files``.

Each row is one file: folder, name, modification time, size and its whole text.
The readers here turn that text into rows on the executors, one file per row,
so the work spreads over the cluster as the number of files grows:

* JSON pages of API records (``{"data": [...]}``) become one row per record;
* CSV drops are split into lines, each data line parsed against its own file's
  header so columns line up by name even when files order them differently;
* JSON-lines files become one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.dates import filename_date

# A CSV field: a double-quoted part that may hold commas, doubled quotes and line
# breaks, if the field starts with one, then anything up to the next comma or line end.
# A quote anywhere else is text. The quantifiers are possessive, so matching never
# backtracks and stays linear in the file size.
_INSIDE = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_INSIDE}(?:"|\z))?+'
_FIELD = rf'{_QUOTED}(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf'({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)'


def files_at(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Files under ``path`` as landed-file rows, read with the ``binaryFile`` source.

    Gives the same columns as ``landed_files`` (file_id, folder, file_name,
    modified_at, size_bytes, content), so every reader here works on a real
    drop folder as well as on the table. ``folder`` is the file's directory
    relative to ``path``; ``file_id`` is a hash of the full path. Bytes are
    read as UTF-8 text without validation, so one file in another encoding
    shows replacement characters instead of failing the whole read.
    ``pattern`` is a glob on file names, such as ``*.csv``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    base = path.rstrip("/")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(jvm_path).toString().rstrip("/")
    raw = reader.load(base)
    full = F.col("path")
    parent = F.regexp_extract(full, r"^(.*)/[^/]*$", 1)
    folder = (F.when(parent.startswith(root + "/"), F.substring(parent, len(root) + 2, 1 << 30))
              .otherwise(F.lit("")))
    return raw.select(F.xxhash64(full).alias("file_id"), folder.alias("folder"),
                      F.regexp_extract(full, r"([^/]*)$", 1).alias("file_name"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.col("length").alias("size_bytes"),
                      F.col("content").cast("string").alias("content"))


def in_folder(files: DataFrame, folder: str) -> DataFrame:
    return files.filter(F.col("folder") == folder)


def under_prefix(files: DataFrame, prefix: str) -> DataFrame:
    return files.filter(F.col("folder").startswith(prefix)) if prefix else files


def visible_files(files: DataFrame) -> DataFrame:
    """Non-empty files whose names do not start with '_' or '.' (markers, hidden)."""
    return files.filter((F.col("size_bytes") > 0)
                        & ~F.col("file_name").startswith("_")
                        & ~F.col("file_name").startswith("."))


def file_manifest(files: DataFrame, prefix: str = "") -> DataFrame:
    """Visible files under a folder prefix, with the date carried in the name."""
    return (visible_files(under_prefix(files, prefix))
            .select("folder", "file_name", "size_bytes", "modified_at",
                    filename_date("file_name").alias("name_date")))


# ---------------------------------------------------------------- JSON pages

USER_RECORD = ("struct<id: bigint, externalId: string, title: string, status: string, "
               "identity: struct<email: string, lastName: string>>")
CREDENTIAL_RECORD = ("struct<id: bigint, card: struct<cardId: string, facilityCode: string>, "
                     "user: struct<id: bigint, externalId: string, identity: struct<email: string>>>")


def page_records(files: DataFrame, record_type: str) -> DataFrame:
    """One row per record of ``{"data": [...]}`` pages, with the page's lineage.

    Malformed pages yield no records (see :func:`malformed_pages`).
    """
    page = F.from_json("content", f"struct<data: array<{record_type}>>")
    return (files.filter(F.try_parse_json("content").isNotNull())
            .select("file_id", "file_name", "modified_at",
                    F.posexplode(page["data"]).alias("pos", "r"))
            .filter(F.col("r").isNotNull()))


def malformed_pages(files: DataFrame) -> DataFrame:
    """Pages whose text is not valid JSON, rejected whole."""
    return (files.filter(F.try_parse_json("content").isNull())
            .select("file_id", "folder", "file_name", F.lit("malformed_json").alias("reason")))


def latest_record_per_id(records: DataFrame) -> DataFrame:
    """One record per id: the copy from the latest page (modified_at, then file_id, then position).

    ``max_by`` is an ordinary aggregate, so each task pre-aggregates its share
    before the shuffle and a hot id never gathers all its copies in one place.
    """
    order = F.struct("modified_at", "file_id", "pos")
    return (records.groupBy(F.col("r.id").alias("id"))
            .agg(F.max_by("r", order).alias("r"))
            .select("r"))


def access_users(files: DataFrame) -> DataFrame:
    """Access-control users from the ``api/users`` pages, one row per user id."""
    recs = latest_record_per_id(page_records(in_folder(files, "api/users"), USER_RECORD))
    return recs.select(
        F.col("r.id").alias("user_id"),
        F.col("r.externalId").alias("external_id"),
        F.col("r.title").alias("title"),
        F.col("r.status").alias("status"),
        F.col("r.identity.email").alias("email"),
        F.col("r.identity.lastName").alias("last_name"))


def access_credentials(files: DataFrame) -> DataFrame:
    """Credentials from the ``api/credentials`` pages, one row per credential id."""
    recs = latest_record_per_id(page_records(in_folder(files, "api/credentials"), CREDENTIAL_RECORD))
    return recs.select(
        F.col("r.id").alias("credential_id"),
        F.col("r.card.cardId").alias("card_id"),
        F.col("r.card.facilityCode").alias("facility_code"),
        F.col("r.user.id").alias("user_id"),
        F.col("r.user.externalId").alias("external_id"),
        F.col("r.user.identity.email").alias("email"))


def json_lines(files: DataFrame, record_type: str) -> DataFrame:
    """One row per non-blank line of JSON-lines files, parsed as ``record_type``."""
    return (files.select("file_id", "file_name",
                         F.explode(F.split("content", r"\r?\n")).alias("line"))
            .filter(F.trim("line") != "")
            .select("file_id", "file_name", F.from_json("line", record_type).alias("r"))
            .select("file_id", "file_name", "r.*"))


# ---------------------------------------------------------------- CSV text

def csv_records(content: Column) -> Column:
    """The non-blank records of a CSV text in order, without their line ends."""
    return F.filter(F.regexp_extract_all(content, F.lit(_RECORD), 1), lambda r: F.trim(r) != "")


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record as an array of strings, with quotes around and doubled inside taken off."""
    def value(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, f'^"({_INSIDE})', 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, f'(?s)^"{_INSIDE}"(.*)$', 1))).otherwise(field)

    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+)"), 1), value)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))


def _header_and_body(files: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Per file: ``keep`` columns, the header record and the data records.

    Splitting happens once per file, in its own projection, so nothing
    downstream re-reads the whole text for each of its lines. Callers explode
    the body with the ``_outer`` generators and drop the empty row themselves:
    a plain explode lets the optimizer add a ``size(body) > 0`` scan filter,
    which would split every file a second time.
    """
    recs = csv_records(F.col("content"))
    return (files.select(*keep, recs.alias("_recs"))
            .select(*keep, F.element_at("_recs", 1).alias("header"),
                    F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_body")))


def csv_lines(files: DataFrame) -> DataFrame:
    """Header and numbered data lines of each file; blank lines are skipped.

    Columns: file_id, file_name, header, line_no (1-based), line.
    """
    return (_header_and_body(files, ("file_id", "file_name"))
            .select("file_id", "file_name", "header", F.posexplode_outer("_body").alias("line_no", "line"))
            .filter(F.col("line_no").isNotNull())
            .withColumn("line_no", F.col("line_no") + 1))


def _parsed_lines(files: DataFrame, keep: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per data line: ``keep``, the file's header names, line_no and the parsed fields.

    Each line is parsed exactly once, inside the generator, so a filter placed
    on the output can never push a second parse below it.
    """
    per_file = _header_and_body(files, keep).select(*keep, csv_fields(F.col("header")).alias("_names"),
                                                    F.transform("_body", csv_fields).alias("_parsed"))
    return (per_file.select(*keep, "_names", F.posexplode_outer("_parsed").alias("line_no", "_values"))
            .filter(F.col("line_no").isNotNull())
            .withColumn("line_no", F.col("line_no") + 1))


def header_names(files: DataFrame) -> DataFrame:
    """Non-empty header names of each file: file_id, pos and name."""
    heads = _header_and_body(files, ("file_id",))
    return heads.select("file_id", F.posexplode(csv_fields(F.col("header"))).alias("pos", "name")).filter(F.col("name") != "")


def header_layout(files: DataFrame) -> list[str]:
    """Column names over all files' headers in first-seen order.

    The result is schema, not data: its size is bounded by the number of
    distinct column names, like any schema inference.
    """
    names = header_names(files).groupBy("name").agg(F.min(F.struct("file_id", "pos")).alias("first"))
    return [r["name"] for r in names.orderBy("first").select("name").collect()]


def csv_rows(files: DataFrame, columns: list[str] | None = None,
             keep: tuple[str, ...] = ("file_id", "file_name"), line_no: bool = True) -> DataFrame:
    """Data lines of CSV files with values aligned to their own file's header by name.

    A column a file lacks is NULL; values stay text as written, empty ones too. Without
    ``columns`` the union of header names is discovered first. Header names
    are case-sensitive, so ``id`` and ``ID`` are two columns; the projection
    here is the last step and nothing downstream needs to look them up by name.
    Each wanted column's position is looked up once per file and picked from
    every line by index.
    """
    columns = header_layout(files) if columns is None else columns
    front = [*keep, "line_no"] if line_no else [*keep]

    def value(name):
        at = F.array_position("_names", name)
        return F.when(at > 0, F.coalesce(F.get(F.col("_values"), at - 1), F.lit("")))

    return _parsed_lines(files, keep).select(*front, *[value(c).alias(c) for c in columns])


def csv_row_maps(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Data lines as ``map<header name, value>``, for storing rows of differing layouts together.

    Where a header repeats a name, its first column counts.
    """
    entries = F.filter(F.transform("_names", lambda n, i: F.struct(n.alias("k"), F.coalesce(F.get(F.col("_values"), i), F.lit("")).alias("v"), i.alias("i"))),
                       lambda e: (e["k"] != "") & (F.array_position("_names", e["k"]) == e["i"] + 1))
    return _parsed_lines(files, keep).select(*keep, "line_no", F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"]))).alias("row"))
