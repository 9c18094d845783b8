"""Pick the dev or prod dataset from a cloud project id.

The environment is the fourth hyphen-separated token of the project id, taken as written:
empty tokens count and nothing is trimmed or case-folded. Only the exact token `dev`
selects dev; anything else selects prod. An id with fewer than four tokens is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENV_TOKEN_INDEX = 3  # zero-based position of the environment token
DEV_TOKEN = "dev"


def env_token(project_id: Column) -> Column:
    """Fourth '-'-separated token of the id, NULL when the id has fewer than four tokens."""
    parts = F.split(project_id, "-", -1)
    return F.when(F.size(parts) > ENV_TOKEN_INDEX, F.get(parts, ENV_TOKEN_INDEX))


def env_routed_projects(projects: DataFrame) -> DataFrame:
    """Per project: its environment token, the environment it routes to, and whether it is valid."""
    token = env_token(F.col("project_id"))
    return projects.select(
        "project_id",
        token.alias("env_token"),
        F.when(token.isNotNull(), F.when(token == DEV_TOKEN, "dev").otherwise("prod")).alias("environment"),
        token.isNotNull().alias("valid"),
    )


def resolve_dataset[T](project_id: str, dev_dataset: T, prod_dataset: T) -> T:
    """Dataset a job running in `project_id` reads or writes; raises on an id too short to route."""
    parts = project_id.split("-")
    if len(parts) <= ENV_TOKEN_INDEX:
        raise ValueError(f"project id {project_id!r} has no environment token")
    return dev_dataset if parts[ENV_TOKEN_INDEX] == DEV_TOKEN else prod_dataset
