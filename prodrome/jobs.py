"""Job discovery, and loading of the reference SQL that specifies each job's expected result."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from prodrome.plans import (
    complaint_matching,
    consultations,
    diagnosis,
    differential_analysis,
    differential_model,
    error_analysis,
    exchange,
    explanation,
    ingestion,
    preparation,
    profiling,
    prototypes,
    questionnaire,
    run_comparison,
    sampling,
    search,
    studies,
    symptom_checker,
    training,
)
from prodrome.streaming import monitoring, patients

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    exchange,
    profiling,
    preparation,
    sampling,
    differential_model,
    differential_analysis,
    prototypes,
    training,
    diagnosis,
    explanation,
    error_analysis,
    run_comparison,
    questionnaire,
    search,
    complaint_matching,
    consultations,
    symptom_checker,
    studies,
    patients,
    monitoring,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function in a job module whose first parameter is ``spark``."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def load_job_sql(job: Job) -> str | None:
    """Load the DuckDB query that computes a job's default result from the input tables, or None if there is none.

    The query is stored in the ``sql`` directory next to the job's module. It is an independent check that jobs
    never run.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        prepend_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_ctes(query: str) -> str:
    """Prepend the CTEs from ``plans/sql/common`` that ``query`` lists on its ``-- uses:`` line.

    Files such as ``cases.test`` and ``cases.validate`` are alternative definitions of the same CTE.
    """
    common_dir = resources.files("prodrome.plans") / "sql" / "common"
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(
            r"[\w.]+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            if name not in ctes:
                definition = (common_dir / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(definition)
                ctes[name] = f"{name.partition('.')[0]} AS (\n{definition})"

    collect_dependencies(query)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
