"""Storing an intermediate result in the shared folder and reading it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation

from dimloom.operators.joins import SideSize, size_metrics
from dimloom.session import new_run_dir


def materialize(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    One job computes the rows once. Later steps read the stored table, so its lineage is cut
    and a lost executor never sends them back to the sources. With ``partition_by``, a later
    filter on those columns reads only the matching folders.
    """
    path = new_run_dir(df.sparkSession, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The known schema also covers an empty result, which leaves no data files behind.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_measured(df: DataFrame, purpose: str) -> tuple[DataFrame, SideSize]:
    """:func:`materialize`, also returning the stored rows' count and summed value size,
    observed while they are written, so measuring them costs no second job."""
    observation = Observation(f"size_{uuid.uuid4().hex}")
    stored = materialize(df.observe(observation, *size_metrics(df)), purpose)
    metrics = observation.get
    return stored, SideSize(int(metrics["rows"]), int(metrics["bytes"]))
