"""Upsert manual edits into the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.operators.relational import get_latest_records
from prodrome.sources.tables import RECORD_FIELDS

EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each patient, breaking ties by the highest ``edit_id``."""
    return get_latest_records(edits, ["patient_id"], EDIT_ORDER)


def add_edit_tracking(patients: DataFrame) -> DataFrame:
    """Cast ``age`` to double and add null ``edited_at`` and ``edit_id`` columns to track each record's source edit."""
    tracking_cols = {
        "edited_at": F.lit(None).cast("timestamp"),
        "edit_id": F.lit(None).cast("bigint"),
    }
    tracked_df = patients.withColumns(
        {"age": F.col("age").cast("double"), **tracking_cols}
    )
    return tracked_df.select("patient_id", "data_split", *EDIT_ORDER, *RECORD_FIELDS)


def merge_edits(patients: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into a patient table that has the ``add_edit_tracking`` schema.

    A stored record is only overwritten by a newer edit, so the merge is idempotent and handles out-of-order edits.
    """
    version = F.struct(*EDIT_ORDER, *RECORD_FIELDS)
    stored_df = patients.select("patient_id", "data_split", version.alias("stored"))
    edited_df = get_latest_edits(edits).select("patient_id", version.alias("edited"))
    merged_df = stored_df.join(edited_df, "patient_id", "full").withColumn(
        "record", F.greatest("stored", "edited")
    )
    return merged_df.select("patient_id", "data_split", "record.*")
