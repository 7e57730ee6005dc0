"""Session-level helpers shared by the operators.

Lineage is cut by writing Parquet tables in the folder the session names in
``spark.checkpoint.dir``; results that must stay fixed across several actions
(range-partition ids, sampled split points) are frozen there before reuse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count a computed side table may have and still be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", f"{label}-{uuid.uuid4().hex[:12]}")


#: Spark then removes a query's shuffle files as soon as it has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Like a reliable checkpoint it cuts the lineage, fixes nondeterministic
    columns (partition ids, sampled range bounds) and survives executor loss,
    but it stores columns compressed instead of serialised rows. Shuffle files are
    removed once the table is written; :func:`release` removes the table.
    """
    spark = df.sparkSession
    path = work_folder(spark, "frozen")
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.parquet(path)
    table.frozen_path = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that :func:`freeze` returned and nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.frozen_path)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only after counting the rows; otherwise leave the join to the planner."""
    if df.count() <= limit:
        return F.broadcast(df)
    return df


#: Rows with long texts that a Python worker gets at once.
TEXTS_AT_ONCE = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let the session pass at most :data:`TEXTS_AT_ONCE` rows to Python at once; a smaller setting stays.

    Spark's own 10,000 rows of whole documents are held several times over, by the
    executor and by each of its Python workers.
    """
    if not 0 < int(spark.conf.get(_BATCH)) <= TEXTS_AT_ONCE:
        spark.conf.set(_BATCH, TEXTS_AT_ONCE)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
