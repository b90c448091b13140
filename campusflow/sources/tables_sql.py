"""Reference SQL for the source-table summary, over views named like the tables."""

from campusflow.sources.tables import SOURCE_TABLES


def _one(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position)
          FROM information_schema.columns WHERE table_name = '{name}') AS columns,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}')::INT AS column_count,
       (SELECT count(*) FROM {name}) AS row_count
"""


SOURCE_TABLE_READ = "\nUNION ALL\n".join(_one(n) for n in SOURCE_TABLES)
