"""Track the latest answers for each visit in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from prodrome.models.catalogs import EvidenceCatalog

# Each state key costs a Python call, so visits with adjacent IDs are bucketed under one key.
# A bucket holds at most one row per visit and evidence code.
_VISITS_PER_STATE_KEY = 32
_MAX_BUFFERED_ROWS = 100_000

_STATE_FIELD_TYPES = {
    "consultation_id": "bigint",
    "evidence": "string",
    "micros": "bigint",
    "answer_id": "bigint",
    "is_yes": "boolean",
}
_STATE_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in _STATE_FIELD_TYPES.items()
)
_LATEST_ANSWERS_SCHEMA = "consultation_id bigint, evidence string, is_yes boolean"


def track_updated_visits(answers_df: DataFrame, catalog: EvidenceCatalog) -> DataFrame:
    """Emit all latest answers (see ``interviews.get_latest_answers``) for the visits updated in each micro-batch.

    Answers are pre-aggregated before the shuffle, so a long-running visit does not cause data skew.
    """
    binary_answers_df = answers_df.where(
        F.col("evidence").isin(catalog.binary_codes)
    ).select(
        "consultation_id",
        "evidence",
        F.unix_micros("answered_at").alias("micros"),
        "answer_id",
        F.col("answer").eqNullSafe("y").alias("is_yes"),
    )
    deduped_df = binary_answers_df.mapInPandas(
        _preaggregate_answers, binary_answers_df.schema
    )
    buckets = deduped_df.withColumn(
        "entry", F.expr(f"consultation_id div {_VISITS_PER_STATE_KEY}")
    ).groupBy("entry")
    return buckets.applyInPandasWithState(
        _update_answer_state,
        _LATEST_ANSWERS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _get_latest_answers(*answer_pdfs: pd.DataFrame | None) -> pd.DataFrame:
    sorted_pdf = pd.concat(answer_pdfs, ignore_index=True).sort_values(
        ["micros", "answer_id"]
    )
    return sorted_pdf.drop_duplicates(["consultation_id", "evidence"], keep="last")


def _preaggregate_answers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer_pdf = None
    for pdf in frames:
        buffer_pdf = _get_latest_answers(buffer_pdf, pdf)
        if len(buffer_pdf) >= _MAX_BUFFERED_ROWS:
            yield buffer_pdf
            buffer_pdf = None
    if buffer_pdf is not None:
        yield buffer_pdf


def _update_answer_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_pdf, updated_ids = (
        pd.DataFrame(dict(zip(_STATE_FIELD_TYPES, state.get))) if state.exists else None
    ), set()
    for pdf in frames:
        latest_pdf = _get_latest_answers(latest_pdf, pdf[list(_STATE_FIELD_TYPES)])
        updated_ids.update(pdf["consultation_id"].unique())
    state.update(tuple(latest_pdf[name].tolist() for name in _STATE_FIELD_TYPES))
    yield latest_pdf.loc[
        latest_pdf["consultation_id"].isin(updated_ids),
        ["consultation_id", "evidence", "is_yes"],
    ]
