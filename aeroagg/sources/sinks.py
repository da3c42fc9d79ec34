"""Report and table writers.

Writers never delete: every run writes a new, uniquely named ``run=<id>``
folder under the output root (ids sort by time), and readers take the newest
run.  A rerun therefore replaces what readers see without removing earlier
output, and a failed run never leaves a half-written current report.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.session import new_run_id

RUN_PREFIX = "run="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none when it does not exist)."""
    return _list_dirs(spark, path)


def _full_path(path: str) -> str:
    """``path`` with its scheme and without trailing slash, so that paths to one folder are equal."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return "file:" + os.path.realpath(parts.path)
    return f"{parts.scheme}://{parts.netloc}{parts.path.rstrip('/')}"


def input_roots(df: DataFrame) -> list[str]:
    """Folders and files that ``df`` was told to read, not the files found there."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def _check_not_input(df: DataFrame, target: str) -> None:
    """Refuse an output folder that is, holds or lies in something ``df`` reads."""
    out = _full_path(target) + "/"
    for root in input_roots(df):
        read = _full_path(root) + "/"
        if read.startswith(out) or out.startswith(read):
            raise ValueError(f"output folder {target} overlaps with input {root}")


def new_run_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"


def latest_run(spark: SparkSession, root: str) -> str:
    """The newest ``run=<id>`` folder under ``root`` holding a completed write."""
    runs = sorted(d for d in _list_dirs(spark, root) if d.startswith(RUN_PREFIX))
    for d in reversed(runs):
        p, fs = _fs(spark, f"{root.rstrip('/')}/{d}/_SUCCESS")
        if fs.exists(p):
            return f"{root.rstrip('/')}/{d}"
    raise FileNotFoundError(f"no completed run under {root}")


def write_tsv_lines(df: DataFrame, root: str, columns: Sequence[str], order: Sequence[Column],
                    single_file: bool = True) -> str:
    """Write headerless UTF-8 ``col1<TAB>col2...`` lines in ``order``; return the run folder.

    A null value is written as an empty field, so every line has the same fields.

    With ``single_file`` one writer task sorts and writes all rows (for reports of
    bounded size: a top-k or one row per route).  Otherwise Spark range-partitions
    the rows and writes ordered part files (part-00000 first).
    """
    _check_not_input(df, root)
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order).select(line)
    else:
        out = df.orderBy(*order).select(line)
    path = new_run_path(root)
    out.write.mode("errorifexists").option("compression", "none").text(path)
    return path


def overwrite_output(lines: DataFrame, root: str, value: str = "value") -> str:
    """Replace what readers of ``root`` see with ``lines`` (text, one row per line); return the run folder.

    Nothing is deleted: the lines go to a new run folder, which readers of the
    newest run take in place of every earlier one, so a rerun shows no stale rows.
    """
    _check_not_input(lines, root)
    path = new_run_path(root)
    lines.select(F.col(value).cast("string").alias("value")).write.mode("errorifexists") \
        .option("compression", "none").text(path)
    return path


def write_route_averages(averages: DataFrame, root: str, single_file: bool = True) -> str:
    """Store all averages as headerless ``route<TAB>avg_delay`` lines ascending by route."""
    return write_tsv_lines(averages, root, ("route", "avg_delay"), [F.col("route").asc()], single_file)


def write_top_routes(ranking: DataFrame, root: str, order: Sequence[Column] | None = None) -> str:
    """Write a ranking as one headerless ``route<TAB>avg_delay`` file in rank order."""
    from aeroagg.operators.ranking import route_rank

    return write_tsv_lines(ranking, root, ("route", "avg_delay"), order or route_rank(), True)


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the newest run's report, in file order."""
    return spark.read.text(latest_run(spark, root))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed_runs(spark: SparkSession, root: str, prefix: str = RUN_PREFIX) -> list[str]:
    """Every folder under ``root`` named ``<prefix>...`` that holds a completed write, oldest first."""
    names = sorted(d for d in _list_dirs(spark, root) if d.startswith(prefix))
    paths = [f"{root.rstrip('/')}/{d}" for d in names]
    return [p for p in paths if path_exists(spark, p + "/_SUCCESS")]


def write_table(df: DataFrame, root: str, partition_by: Sequence[str] = (), run: bool = True) -> str:
    """Write a Parquet table, optionally partitioned; return the folder written.

    With ``run`` the table goes to a new ``run=<id>`` folder under ``root``;
    otherwise to ``root`` itself, which must not exist yet.
    """
    path = new_run_path(root) if run else root.rstrip("/")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete run of a table written by :func:`write_table`."""
    return spark.read.parquet(latest_run(spark, root))


def _partition_dirs(spark: SparkSession, folder: str, columns: Sequence[str]) -> list[str]:
    """Relative ``c1=v1/c2=v2/...`` partition folders under ``folder`` for ``columns`` in order."""
    if not columns:
        return [""]
    found = []
    for d in _list_dirs(spark, folder):
        if d.startswith(columns[0] + "="):
            for rest in _partition_dirs(spark, f"{folder}/{d}", columns[1:]):
                found.append(f"{d}/{rest}" if rest else d)
    return found


def read_latest_partitions(spark: SparkSession, root: str, column: str | Sequence[str],
                           cast: str = "int") -> DataFrame:
    """A partitioned table where each partition comes from the newest run holding it.

    ``column`` names the partition column, or the nested partition columns in
    folder order.  A run that rewrites some partitions replaces only those;
    partitions it did not write keep coming from earlier runs.  Partition values
    are cast to ``cast``.
    """
    columns = [column] if isinstance(column, str) else list(column)
    chosen: dict[str, str] = {}
    for run in committed_runs(spark, root):
        for part in _partition_dirs(spark, run, columns):
            chosen[part] = run
    if not chosen:
        raise FileNotFoundError(f"no completed partitions under {root}")
    by_run: dict[str, list[str]] = {}
    for part, run in sorted(chosen.items()):
        by_run.setdefault(run, []).append(f"{run}/{part}")
    frames = []
    for run, paths in sorted(by_run.items()):
        df = spark.read.option("basePath", run).parquet(*paths)
        frames.append(df.select(*[c for c in df.columns if c not in columns],
                                *[F.col(c).cast(cast).alias(c) for c in columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
