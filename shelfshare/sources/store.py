"""Where jobs write, and how a snapshot is published.

Outputs go under one root folder. The root is the session setting
``spark.shelfshare.outputDir`` when given, else a folder inside
``spark.checkpoint.dir``, which on a cluster is the shared folder that survives
lost executors, and which later sessions find again. Only a local-mode session without a checkpoint directory gets
a fresh temporary folder.

Every write replaces its own target, so a rerun after a stop writes the same
result. A snapshot is written to a version folder of its own, with one
sub-folder per table, and then named in the ``_published`` list beside the
versions. Readers take the version named last, so a write that stops halfway
leaves the snapshot before it in place.
"""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.shelfshare.outputDir"
MARKER = "_published"
PUBLISHED = "at double, version string"
# Independent Spark jobs a writer submits at once (for example one per table).
CONCURRENT_JOBS = 4
# What one task of a shuffle takes, about: rows of the largest table, and compressed bytes.
TASK_ROWS = 200_000
TASK_BYTES = "8m"

R = TypeVar("R")


def concurrently(tasks: Iterable[Callable[[], R]], workers: int = CONCURRENT_JOBS) -> list[R]:
    """Run independent job-submitting tasks from a few threads; results in task order.

    Spark schedules jobs from several threads side by side, so small tables
    do not leave the cluster idle while each waits for the previous one.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Shuffles that run inside are cut into tasks whose size does not grow with ``tables``.

    By itself Spark deals any amount of rows to a set number of partitions and
    joins these until there is about one for each core, so that a task's sorts
    take memory in proportion to the tables. The session's settings are put
    back afterwards: a result must be written inside to profit.
    """
    conf = tables[0].sparkSession.conf
    parts = math.ceil(max(t.count() for t in tables) / TASK_ROWS)
    number, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: conf.get(k) for k in (number, size)}
    if parts > 1:
        conf.set(number, str(max(parts, int(before[number]))))
        conf.set(size, TASK_BYTES)
    try:
        yield
    finally:
        for k, v in before.items():
            conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set only where it is unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfshare-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    # Spark adds a folder of the session's own to the checkpoint folder it is given.
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/shelfshare-output"


def run_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable output folder of one job over given inputs, so reruns overwrite."""
    digest = hashlib.sha1("|".join(map(str, inputs)).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/{digest}"


def write_table(df: DataFrame, path: str, sort_by: tuple[str, ...] = (), partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet, replacing ``path``, and return a reader of it.

    Reading back from the written files cuts the lineage, so a later step
    does not recompute the plan and a lost executor costs only a re-read.
    ``sort_by`` orders rows within each file to tighten Parquet statistics;
    ``partition_by`` writes one folder per value, so readers filtering on
    those columns skip the other folders.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(path: str) -> str:
    """A folder under ``path`` for the next version of a snapshot."""
    return f"{path}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the one that readers of the snapshot at ``path`` take."""
    row = spark.createDataFrame([(time.time(), version.rpartition("/")[2])], PUBLISHED)
    row.coalesce(1).write.mode("append").json(f"{path}/{MARKER}")


def published_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the snapshot's version published last, None if there is none."""
    if not exists(spark, f"{path}/{MARKER}"):
        return None
    last = spark.read.schema(PUBLISHED).json(f"{path}/{MARKER}").agg(F.max_by("version", "at")).first()[0]
    return f"{path}/{last}" if last else None


def exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_snapshot(
    db: Mapping[str, DataFrame],
    path: str,
    sort_keys: Mapping[str, tuple[str, ...]] | None = None,
    partition_by: Mapping[str, tuple[str, ...]] | None = None,
) -> dict[str, DataFrame]:
    """Write every table of ``db`` as a new version under ``path``, then publish it.

    ``sort_keys`` and ``partition_by`` give per-table file layouts (see ``write_table``).
    """
    spark = next(iter(db.values())).sparkSession
    names, version = list(db), new_version(path)
    sorts, parts = sort_keys or {}, partition_by or {}
    tasks = [lambda n=n: write_table(db[n], f"{version}/{n}.parquet", sorts.get(n, ()), parts.get(n, ())) for n in names]
    written = dict(zip(names, concurrently(tasks)))
    publish(spark, path, version)
    return written


def is_published(spark: SparkSession, path: str) -> bool:
    return published_version(spark, path) is not None


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
