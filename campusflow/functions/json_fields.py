"""JSON request bodies built as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_build(struct_col: Column) -> Column:
    """Compact JSON of a struct, keeping explicit nulls and field order."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def classify_status(kind, code) -> Column:
    """Outcome of an API call: added, duplicate, ok or failed.

    Card creation answers 201 when added and 400 for a duplicate; a user patch
    answers 200 and a custom-field patch 204. Deletes are not checked.
    """
    kind = F.col(kind) if isinstance(kind, str) else kind
    code = F.col(code) if isinstance(code, str) else code
    return (F.when(kind == "credential_delete", F.lit("ok"))
            .when((kind == "card_post") & (code == 201), F.lit("ok"))
            .when((kind == "card_post") & (code == 400), F.lit("duplicate"))
            .when((kind == "user_patch") & (code == 200), F.lit("ok"))
            .when((kind == "field_patch") & (code == 204), F.lit("ok"))
            .otherwise(F.lit("failed")))
