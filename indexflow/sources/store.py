"""Where an index lives and what is known about it.

An *index* is a location plus a Spark data source format.  ``parquet`` and
``json`` are the built-in index formats; any other format name (a search
cluster connector, for instance) is handed to Spark as is.

For the built-in formats small metadata files, ``_index_meta.N.json``, are kept
inside the index folder; each change adds a file with the next number, and the highest holds.  Spark's file readers skip names starting with an
underscore, so the file never shows up as data.  A batch load writes its rows to
a new folder under ``_data``, and the metadata file it then adds names the folders
that make up the index: readers see the index as it was before or after a load,
and a load that fails changes nothing.  The metadata also records what file
layouts lose:

* the schema and column order (partition columns move to the end, text keys
  such as ``007`` would be read back as numbers, an empty partitioned write
  has no file to infer a schema from);
* the partition columns;
* how the index is written: ``batch``, or by a streaming load in
  ``append``, ``update`` or ``complete`` mode, with the key and version
  columns needed to resolve stored versions on read.

The file is read and written through the Hadoop FileSystem API of the
session, so it works on any file system the cluster can reach.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

META_FILE = re.compile(r"_index_meta\.(\d+)\.json")
STREAM_LOG = "_spark_metadata"
DATA_FOLDER = "_data"
REMOVED_FOLDER = "_removed"
PART_COLUMN = "indexflow_part"  # folders of one load look like a partition, so that Spark reads several in one scan
FILE_FORMATS = ("parquet", "json", "orc", "csv", "text", "avro")


@dataclass
class IndexMeta:
    """What the metadata file of an index holds."""

    format: str
    schema_json: str
    partition_by: list[str] = field(default_factory=list)
    kind: str = "batch"  # batch | append | update | complete
    key: list[str] = field(default_factory=list)
    version_column: str | None = None
    removed_column: str | None = None  # true in the last stored version of a row that is gone; readers don't see the column
    committed_batch: int | None = None
    committed_result: str | None = None  # folder of the result that holds, in complete mode
    checkpoint: str | None = None  # where the streaming load that owns the index keeps its progress
    parts: list[str] | None = None  # folders with the rows of a batch index; None is the index folder itself
    # Removed documents: a folder with their keys, and of how many of the first parts they are removed.
    removed: list[tuple[str, int]] = field(default_factory=list)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def to_text(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_text(text: str) -> "IndexMeta":
        return IndexMeta(**json.loads(text))


def is_file_format(fmt: str) -> bool:
    return fmt.lower() in FILE_FORMATS


def _hadoop(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(conf), path, jvm


def qualify(spark: SparkSession, location: str) -> str:
    """The fully qualified URI of a location (``file:/...``, ``hdfs://...``)."""
    fs, path, _ = _hadoop(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """True when the index location exists, even if it holds no rows; not when only unfinished loads left folders there."""
    fs, path, _ = _hadoop(spark, location)
    if not fs.exists(path):
        return False
    entries = fs.listStatusIterator(path)
    empty = True
    while entries.hasNext():
        empty = False
        if entries.next().getPath().getName() not in (DATA_FOLDER, REMOVED_FOLDER):
            return True
    return empty


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The folders whose whole name matches the last part of ``pattern``, in name order; ``*`` stands for any text."""
    parent, name = pattern.rstrip("/").rsplit("/", 1)
    wanted = re.compile(".*".join(map(re.escape, name.split("*"))), re.DOTALL)
    fs, path, _ = _hadoop(spark, parent)
    if not fs.exists(path):
        return []
    entries, found = fs.listStatusIterator(path), []
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory() and wanted.fullmatch(entry.getPath().getName()):
            found.append(f"{parent}/{entry.getPath().getName()}")
    return sorted(found)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder.  Callers pass only folders they wrote themselves."""
    fs, path, jvm = _hadoop(spark, source)
    new = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(path, new):
        raise OSError(f"could not move {source!r} to {target!r}")


def new_folder(kind: str = DATA_FOLDER) -> str:
    """A new folder name inside an index, for the rows or the removed keys of one load."""
    return f"{kind}/{PART_COLUMN}={uuid.uuid4().hex}"


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """Folders that the index no longer names: replaced by an overwrite or a later result, or of loads that never finished.

    Nothing removes them, because a reader may still use them and a running load
    has not been named yet. Delete those that are older than any running job.
    """
    meta = read_meta(spark, location)
    used = {*(meta.parts or []), *(folder for folder, _ in meta.removed), meta.committed_result} if meta is not None else set()
    fs, _, jvm = _hadoop(spark, location)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{{{DATA_FOLDER},{REMOVED_FOLDER}}}/*")) or []
    names = [f"{f.getPath().getParent().getName()}/{f.getPath().getName()}" for f in found]
    if meta is not None and meta.kind == "complete":
        results = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/batch_id=*")) or []
        names += [f.getPath().getName() for f in results]
    return [f"{location.rstrip('/')}/{name}" for name in names if name not in used]


def is_stream_owned(spark: SparkSession, location: str) -> bool:
    """True when a streaming file sink writes this index (it keeps a commit log)."""
    return exists(spark, f"{location.rstrip('/')}/{STREAM_LOG}")


def has_data(spark: SparkSession, location: str) -> bool:
    """True when the location holds anything besides hidden bookkeeping files."""
    fs, path, _ = _hadoop(spark, location)
    if not fs.exists(path):
        return False
    # Stop at the first visible entry instead of listing a folder that may hold many files.
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def has_batches(spark: SparkSession, location: str) -> bool:
    """True when the location holds folders that a streaming load writes, one for each micro-batch."""
    fs, _, jvm = _hadoop(spark, location)
    return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/batch_id=*")) or [])


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder and its contents.  Callers pass only folders they wrote themselves."""
    fs, path, _ = _hadoop(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def _read_text(fs, path, jvm) -> str:
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return "\n".join(lines)


def _meta_files(spark: SparkSession, location: str) -> dict[int, str]:
    """The metadata files of an index by number."""
    fs, _, jvm = _hadoop(spark, location)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/_index_meta.*.json")) or []
    names = [f.getPath().getName() for f in found]
    return {int(m[1]): m[0] for m in map(META_FILE.fullmatch, names) if m}


def read_meta(spark: SparkSession, location: str) -> IndexMeta | None:
    """The metadata of an index, or None when it has none.

    A metadata file never changes once it has its name, so a reader sees one
    whole version, whatever is written meanwhile.
    """
    files = _meta_files(spark, location)
    return _read_number(spark, location, max(files)) if files else None


def _read_number(spark: SparkSession, location: str, number: int) -> IndexMeta:
    fs, path, jvm = _hadoop(spark, f"{location.rstrip('/')}/_index_meta.{number}.json")
    return IndexMeta.from_text(_read_text(fs, path, jvm))


# Local file systems replace an existing file on rename; this keeps the loads of one process apart.
_COMMITS = threading.Lock()


def _add_meta(spark: SparkSession, location: str, number: int, meta: IndexMeta) -> bool:
    """Write a metadata file under a number; False if another writer took it."""
    fs, _, jvm = _hadoop(spark, location)
    path = jvm.org.apache.hadoop.fs.Path
    root = location.rstrip("/")
    temporary, target = path(f"{root}/_{uuid.uuid4().hex}.tmp"), path(f"{root}/_index_meta.{number}.json")
    out = fs.create(temporary, True)
    try:
        out.write(bytearray(meta.to_text().encode("utf-8")))
    finally:
        out.close()
    with _COMMITS:
        if not fs.exists(target) and fs.rename(temporary, target):
            return True
    fs.delete(temporary, False)
    return False


def commit(spark: SparkSession, location: str, change: Callable[[IndexMeta | None], IndexMeta]) -> str:
    """Add the metadata that ``change`` makes of the latest, and return the name of its file.

    If another writer adds a file in between, ``change`` is asked again with that
    one, so loads that run at the same time build on each other. The file system
    must refuse to rename onto an existing file, as HDFS does.
    """
    while True:
        number = max(_meta_files(spark, location), default=0)
        if _add_meta(spark, location, number + 1, change(_read_number(spark, location, number) if number else None)):
            return f"_index_meta.{number + 1}.json"


def write_meta(spark: SparkSession, location: str, meta: IndexMeta) -> str:
    """Add a metadata file that holds from now on, whatever held before."""
    return commit(spark, location, lambda _: meta)
