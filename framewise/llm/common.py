"""Shared pieces: written intermediate tables, word codes, readying Python workers."""

from __future__ import annotations

import tempfile
import zipfile
import zlib
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from framewise.session import scratch_path

#: Words everywhere in this package: runs of anything but ASCII white space.
#: ``bytes.split()`` cuts UTF-8 text in exactly this way.
SPACE = r"[\x20\x09-\x0D]+"

_SENT: set[str] = set()

#: Folder of each table that ``written`` returned.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Cuts the lineage, so later jobs neither repeat the work above nor depend
    on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Free the disk space of tables that ``written`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def prepare_workers(spark: SparkSession, rows: int = 1000) -> None:
    """Ready the session for functions of this package that run in Python workers.

    Sends the package's source along with the application, so executors need
    no copy of it, and passes texts in batches of at most ``rows`` rows: the
    default of 10,000 would hold gigabytes where long documents meet.  A
    smaller batch setting of the session is left as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
    application = spark.sparkContext.applicationId
    if application not in _SENT:
        package = Path(__file__).parent.parent
        archive = Path(tempfile.mkdtemp(prefix="framewise-code-"), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        _SENT.add(application)


class WordCodes(dict):
    """Stable 32-bit code of each word (UTF-8 bytes), remembered up to ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = zlib.crc32(word)
        return code
