"""A table split by date that many writers append to while small files are merged.

Each version of the table is one small text file that lists its data files with their row
counts. A writer stores its data files first and then adds the next version; creating that
file under its number succeeds for one writer only, the others start again from the newest
version. So readers always see whole appends, and a writer that stops early changes nothing.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.sources import storage

#: Rows that a merged file may hold.
MAX_ROWS = 1_000_000

# A local file system checks for an existing file and renames in two steps.
_COMMIT = threading.Lock()


def file_name() -> Column:
    """A row's data file, relative to the table's root."""
    return F.substring_index("_metadata.file_path", "/", -3)  # batch=.../date=.../file


class VersionedTable:
    """The table under ``root`` with the columns of ``schema`` (DDL), split by its column ``date``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.written: dict[str, int] = {}

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def newest(self) -> tuple[int, dict]:
        """Number and content of the newest version: ``files`` with their rows, and the ``sources`` taken."""
        names = [name for name in storage.child_names(self.spark, f"{self.root}/versions") if name.isdigit()]
        if not names:
            return 0, {"files": {}, "sources": {}}
        path = self._path(f"versions/{names[-1]}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1]), json.loads(text)

    def _commit(self, change: Callable[[dict], dict | None]) -> bool:
        """Add a version made by ``change`` from the newest one; False if it gives None."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while True:
            number, content = self.newest()
            content = change(content)
            if content is None:
                return False
            draft, target = self._path(f"drafts/{uuid.uuid4().hex}"), self._path(f"versions/{number + 1:012d}")
            stream = draft.getFileSystem(conf).create(draft)
            stream.write(bytearray(json.dumps(content).encode()))
            stream.close()
            draft.getFileSystem(conf).mkdirs(target.getParent())
            options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            try:
                with _COMMIT:
                    jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, target, options)
                return True
            except Py4JJavaError as error:
                draft.getFileSystem(conf).delete(draft, False)
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise

    def _store(self, rows: DataFrame) -> dict[str, int]:
        """Write ``rows`` to a folder of their own; returns its files, relative to the root, with their rows."""
        folder = f"{self.root}/batch={uuid.uuid4().hex}"
        rows.write.partitionBy("date").parquet(folder)
        stored = self.spark.read.schema(self.schema).parquet(folder)
        files = {r.name: r["count"] for r in stored.groupBy(file_name().alias("name")).count().collect()}
        self.written.update(files)
        return files

    def _rows_of(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/{name}" for name in files])

    def read(self) -> DataFrame:
        """The rows of the newest version; later appends and merges do not change them."""
        return self._rows_of(sorted(self.newest()[1]["files"])).drop("batch")

    def append(self, rows: DataFrame, source: str | None = None, number: int = 0) -> bool:
        """Add ``rows``. A ``source`` numbers its appends upwards, and repeats of one are left out."""

        def taken(content: dict) -> bool:
            return source is not None and content["sources"].get(source, -1) >= number

        if taken(self.newest()[1]):
            return False
        files = self._store(rows)

        def change(content: dict) -> dict | None:
            if taken(content):
                return None
            sources = content["sources"] | ({source: number} if source is not None else {})
            return {"files": content["files"] | files, "sources": sources}

        return self._commit(change)

    def compact(self, max_rows: int = MAX_ROWS) -> int:
        """Merge each date's small files and split its large ones; returns how many files were replaced.

        Afterwards no file holds more than ``max_rows`` rows, and of each date at most one
        holds fewer than half as many. Files of the right size are not read. Appends that end
        meanwhile stay as they are; if another merge took one of the files, nothing changes.
        """
        dates = defaultdict(dict)
        for name, rows in sorted(self.newest()[1]["files"].items()):
            if not max_rows / 2 <= rows <= max_rows:
                dates[name.split("/")[1]][name] = rows
        places, targets = [], 0
        for files in dates.values():
            if len(files) == 1 and max(files.values()) <= max_rows:
                continue
            total, before = sum(files.values()), 0
            parts = -(-total // max_rows)
            for name, rows in files.items():
                places.append((name, before, total, parts, targets))
                before += rows
            targets += parts
        if not places:
            return 0
        old = [place[0] for place in places]
        # Every row has a place among its date's rows, which are cut into files of equal length.
        plan = self.spark.createDataFrame(places, "name string, before long, total long, parts long, first long")
        rows = self._rows_of(old).drop("batch")
        columns = rows.columns
        rows = rows.select(*columns, file_name().alias("name"), F.col("_metadata.row_index").alias("row_index"))
        place = F.expr("CAST(first + (before + row_index) * parts div total AS INT)")
        merged = rows.join(plan, "name").repartitionById(targets, place).select(*columns)
        new = self._store(merged)

        def change(content: dict) -> dict | None:
            if not all(name in content["files"] for name in old):
                return None
            kept = {name: rows for name, rows in content["files"].items() if name not in set(old)}
            return content | {"files": kept | new}

        return len(old) if self._commit(change) else 0

    def remove_replaced(self) -> int:
        """Remove the files that this object wrote and the newest version no longer lists.

        Call it once no reader uses an older version. Returns the number of files removed.
        """
        live = self.newest()[1]["files"]
        replaced = [name for name in self.written if name not in live]
        for name in replaced:
            storage.remove_folder(self.spark, f"{self.root}/{name}")
            del self.written[name]
        return len(replaced)
