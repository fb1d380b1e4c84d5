"""A keyed user dimension stored by document, updated in place by daily merges.

The table is partitioned into hash buckets of the document. A merge reads only the
buckets that the day's changes touch, keeps per document the row with the latest change
time (then the larger user id), and replaces just those buckets. Untouched buckets are
never rewritten, and merging the same changes again leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.joins import measure
from dimloom.plans.users import latest_per_document
from dimloom.sources.csv_sink import publish, set_aside

KEY = "Numero_Identificacion"
BUCKET = "doc_bucket"
# The number of buckets a table was written with, kept as its outer partition column.
BUCKETS = "doc_buckets"
# Size of the values in one bucket, which a merge rewrites as a whole.
BUCKET_BYTES = 256 << 20
# Folder in the table, hidden from readers, with merged buckets that wait to be put in place.
_MERGED = "_merged"


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, F.pmod(F.xxhash64(F.col(KEY)), F.lit(buckets)).cast("int"))


def _by_bucket(df: DataFrame) -> DataFrame:
    """Rows grouped by bucket for writing; a large bucket is shared out among several tasks."""
    return df.hint("rebalance", BUCKET)


def write_keyed_dimension(dimension: DataFrame, path: str, buckets: int | None = None) -> None:
    """Store a keyed dimension (one row per document, with ``user_id``) at ``path``.

    The number of buckets follows the measured size unless given. It is stored with the
    table, and merges use it.
    """
    buckets = buckets or max(1, -(-measure(dimension).bytes // BUCKET_BYTES))
    _by_bucket(_with_bucket(dimension, buckets)).write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(path)


def read_keyed_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The stored keyed dimension, without its bucket columns."""
    return spark.read.parquet(path).drop(BUCKETS, BUCKET)


def finish_merge(spark: SparkSession, path: str) -> int:
    """Move the buckets that a merge has written, but not yet put in place, into the table at ``path``.

    A merge calls this itself, first for an earlier merge that stopped part-way. Each bucket is
    swapped in by renaming, and the old one is kept in ``_replaced``. Returns the number of buckets moved.
    """
    merged = f"{path.rstrip('/')}/{_MERGED}"
    moved = 0
    for outer in _folders(spark, merged):
        for bucket in _folders(spark, f"{merged}/{outer}"):
            publish(spark, f"{merged}/{outer}/{bucket}", f"{path.rstrip('/')}/{outer}/{bucket}")
            moved += 1
    set_aside(spark, merged)
    return moved


def _folders(spark: SparkSession, path: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory())


def stage_merge(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Write the buckets of the stored dimension that ``changes`` touch, merged with them, beside the table.

    The table itself stays as it is until :func:`finish_merge`. The folder gets its final name
    only when all buckets are written, so a half-written merge is never put in place.
    """
    stored = spark.read.parquet(path)
    keyed_changes = _with_bucket(changes, stored.select(BUCKETS).first()[0])
    # At most one small integer per bucket: the partitions to read and rewrite.
    touched = sorted(r[0] for r in keyed_changes.select(BUCKET).distinct().collect())
    if not touched:
        return
    columns = [*(c for c in stored.columns if c not in (BUCKETS, BUCKET)), BUCKETS, BUCKET]
    combined = stored.where(F.col(BUCKET).isin(touched)).select(*columns).unionByName(keyed_changes.select(*columns))
    staged = f"{path.rstrip('/')}/_merging/{uuid.uuid4().hex}"
    _by_bucket(latest_per_document(combined)).write.partitionBy(BUCKETS, BUCKET).parquet(staged)
    publish(spark, staged, f"{path.rstrip('/')}/{_MERGED}")


def upsert_keyed_dimension(spark: SparkSession, path: str, changes: DataFrame) -> int:
    """Merge changed dimension rows (with ``user_id``) into the stored dimension.

    A changed document replaces the stored row when its change time is later, or equal
    with a larger user id; a new document is inserted; other rows stay. Returns the
    number of buckets rewritten. If the run stops part-way, running it again first puts the
    remaining buckets in place; until then a reader may miss the one that was being swapped.
    """
    finish_merge(spark, path)
    # An empty dimension, as before the first day, has no files to take a schema from.
    if spark.read.schema(_with_bucket(changes, 1).schema).parquet(path).isEmpty():
        if changes.isEmpty():
            return 0
        write_keyed_dimension(latest_per_document(changes), path)
        return spark.read.parquet(path).select(BUCKET).distinct().count()
    stage_merge(spark, path, changes)
    return finish_merge(spark, path)
