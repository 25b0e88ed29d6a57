"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from filedrop.storage import Tree, has_scheme

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[Tree | None] = ContextVar("workspace", default=None)
_ship_lock = threading.Lock()
_applications_with_package: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, as a full URI.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="filedrop-"))
        folder = context.getCheckpointDir()
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Prefix a path that has no scheme with the default file system, so Spark and Python tasks resolve it alike."""
    if has_scheme(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if default_fs.startswith("file:"):
        return f"file://{Path(path).absolute()}"
    return f"{default_fs.rstrip('/')}/{path.lstrip('/')}"


def _get_library_folder(spark: SparkSession) -> Tree:
    return Tree(get_shared_folder(spark)).subtree("filedrop")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique URI for a new folder in shared storage."""
    return (_workspace.get() or _get_library_folder(spark)).locate(
        f"{purpose}-{uuid.uuid4().hex}"
    )


def new_working_tree(spark: SparkSession, purpose: str) -> Tree:
    """Return a new, empty file tree in the shared folder."""
    return (_workspace.get() or _get_library_folder(spark)).new_working_tree(purpose)


@contextmanager
def staging_tree(spark: SparkSession, purpose: str = "staging") -> Iterator[Tree]:
    """Yield a temporary working tree that is deleted on exit, even if the block raises."""
    tree = new_working_tree(spark, purpose)
    try:
        yield tree
    finally:
        with tree.connect() as storage:
            storage.discard()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the listings, sandboxes and unnamed journals created inside the block on exit.

    Outside a workspace they are retained, like Spark checkpoints, because a lazy result may still need them.
    """
    with staging_tree(spark, "workspace") as tree:
        token = _workspace.set(tree)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, so later actions neither recompute it nor repeat its side effects."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark plans later joins with accurate size statistics.

    Use it when a task expands one row into many. Spark cannot estimate that fan-out, and would
    broadcast a listing of a billion files because it was derived from sixteen root rows.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters in a URI so that Spark's readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", uri)


def get_min_row(df: DataFrame, order_col: str) -> Row | None:
    """Return the first row by ``order_col`` in one job. Unordered, ``first()`` runs several if ``df`` is empty."""
    return df.orderBy(order_col).first()


def execute(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects, discarding the output."""
    df.write.format("noop").mode("append").save()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parent
    with _ship_lock:
        if app_id in _applications_with_package or not package_dir.is_dir():
            return
        tree = _get_library_folder(spark)
        archive_name = f"code-{uuid.uuid4().hex}.zip"
        with tree.connect() as storage, storage.publish(archive_name) as out:
            out.write(_zip_package(package_dir))
        spark.sparkContext.addPyFile(tree.locate(archive_name).removeprefix("file://"))
        _applications_with_package.add(app_id)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
