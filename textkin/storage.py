"""Hadoop file system utilities and intermediate storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local Spark property holding the folder of the innermost ``scratch_scope``.
_SCOPE_PROPERTY = "textkin.scratch.scope"

BYTES_PER_TASK = 128 * 1024 * 1024

# Parquet options for tables that may hold full texts, which the default codec compresses poorly.
FOR_TEXTS = {"compression": "zstd"}

# Name prefixes of Spark data files, partition folders and marker files.
_OUTPUT = re.compile(
    r"\.?part-|\w+=|\.?_(SUCCESS|temporary|started|committed)|\.spark-staging"
)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a path's modification time in epoch milliseconds, as reported by its file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and root Spark would resolve it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a library-managed folder, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # One JVM call per entry is slow, so try parsing the listing from one string, "{path,path}".
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    children = listing.split(fs.makeQualified(hadoop_path).toString() + "/")[1:]
    if len(children) != len(paths):
        return sorted(child.getName() for child in paths)
    return sorted(child[:-1] for child in children)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required on a cluster, because every executor needs access to the folder. A
    local session may leave it unset and gets a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        temp_dir = "file://" + tempfile.mkdtemp(prefix="textkin-")
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder, deleted on scope or application exit."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = f"{scope_dir or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's temporary folders on exit, so long-running jobs do not leak them."""
    sc = spark.sparkContext
    scope_dir = create_temp_folder(spark, "scope")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        fs, hadoop_path = _get_filesystem_and_path(spark, scope_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def overwrite(rows: DataFrame, path: str, file_format: str, **options) -> None:
    """Write ``rows`` to ``path``, replacing any previous output.

    Spark's overwrite mode deletes everything under the path, so this raises ``FileExistsError``
    if the path contains anything other than previous Spark output.
    """
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, path)
    if fs.isFile(hadoop_path) or not all(
        map(_OUTPUT.match, list_child_names(rows.sparkSession, path))
    ):
        raise FileExistsError(f"{path} holds other files than an earlier output")
    rows.write.save(path, file_format, "overwrite", **options)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    overwrite(rows, path, "parquet", partitionBy=partition_by)
    quoted_columns = ("`{}`".format(name.replace("`", "``")) for name in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*quoted_columns)
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared folder."""
    return write_table(rows, create_temp_folder(rows.sparkSession, "table"))


def is_large(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` are large enough to give every core a task.

    This relies on Spark's size estimates, so it may guide performance choices but must never
    affect results.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )
    return (
        size_bytes >= rows.sparkSession.sparkContext.defaultParallelism * BYTES_PER_TASK
    )


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a batch scan of one table with only projections and filters."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation" and not rows.isStreaming


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table if large, otherwise as a checkpoint.

    Use this instead of ``checkpoint`` for wide rows and in loops. Parquet allows column pruning
    and has accurate size statistics, whereas a checkpoint inherits an estimate that every join
    multiplies, until in a loop the number itself has too many digits.
    """
    return stored(rows) if is_large(rows) else checkpoint(rows)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
