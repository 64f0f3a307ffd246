"""Parse and validate raw visit records from the symptom checker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.operators.relational import lookup_join
from prodrome.runtime import Materializer

VISIT_FIELDS = (
    "consultation_id",
    "started_at",
    "complaint",
    "age",
    "sex",
    "yes_evidences",
)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?)(Z|[+-]\d\d:?\d\d)?\z"
)


def validate_visits(records_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Parse the ``fields`` of CSV records into a typed ``visit`` struct, and set ``fault`` on invalid records.

    Timestamps without a time zone are read as UTC. Among valid records with the same id, the first by file and
    line is accepted and the rest are flagged as duplicates.
    """
    local_time, zone = (
        F.regexp_extract("fields.started_at", _ISO_TIMESTAMP_PATTERN, group)
        for group in (1, 2)
    )
    evidences_json = F.col("fields.yes_evidences")
    parsed_fields = {
        "consultation_id": F.col("fields.consultation_id").try_cast("bigint"),
        "started_at": F.concat(
            local_time, F.when(zone == "", "Z").otherwise(zone)
        ).try_cast("timestamp"),
        "yes_evidences": F.when(
            evidences_json.rlike(r"\]\s*\z"),
            F.from_json(evidences_json, "array<string>"),
        ),
    }
    visit = F.struct(
        *(
            parsed_fields.get(name, F.col("fields")[name]).alias(name)
            for name in VISIT_FIELDS
        )
    )
    error_reason = F.coalesce(
        "fault",
        F.when(F.col("visit.consultation_id").isNull(), "unreadable id"),
        F.when(F.col("visit.started_at").isNull(), "unreadable time"),
        F.when(
            F.col("visit.yes_evidences").isNull() & evidences_json.isNotNull(),
            "unreadable evidences",
        ),
    )
    parsed_df = records_df.withColumn("visit", visit).withColumn("fault", error_reason)
    is_valid = F.col("fault").isNull()
    position = F.struct("file_path", "line_no")
    validated_df = materialize(
        parsed_df.drop("fields").withColumn(
            "id", F.when(is_valid, F.col("visit.consultation_id"))
        )
    )

    id_stats_df = (
        validated_df.filter(is_valid)
        .groupBy("id")
        .agg(F.min(position).alias("first"), F.count("*").alias("n_records"))
    )
    joined_df = lookup_join(
        validated_df,
        materialize(id_stats_df.filter(F.col("n_records") > 1)),
        "id",
        spread_by="line_no",
    )
    error_reason = F.when(F.col("first") < position, "repeated id").otherwise(
        F.col("fault")
    )
    return joined_df.select(
        "file_path", "line_no", "text", "visit", error_reason.alias("fault")
    )
