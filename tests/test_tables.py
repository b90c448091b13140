import pytest

from campusflow.sources import tables, tables_sql
from tests.compare import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_source_table_read_matches_reference_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    n = assert_same(tables.source_table_read(spark, root), root, tables_sql.SOURCE_TABLE_READ)
    assert n == len(tables.SOURCE_TABLES)


def test_table_summary_counts_every_row(spark):
    # Made-up rows, with a repeat and a NULL, which are all counted.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, name string")
    row = tables.table_summary("t", df).first()
    assert (row["table_name"], row["columns"], row["column_count"], row["row_count"]) == ("t", "id,name", 2, 3)
