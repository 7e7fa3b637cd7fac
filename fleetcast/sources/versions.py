"""Tables whose parts are replaced as a whole, with readers switched at once.

Every replacement writes its rows to a folder of its own, which nobody reads yet. A manifest then names the folder of each part,
and appears under the next number in one rename. Readers take the latest manifest, so they see a
replacement fully or not at all, a stopped job changes nothing, and a part whose new result is empty ends up empty. Folders
that no manifest needs any more stay until the storage expires them.

Layout: ``data/<version>/<part columns>/`` and ``manifests/<number>``.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import and_, or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTable:
    """A table under ``path`` in parts, one for each combination of the values of ``columns``."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark, self.path, self.columns = spark, path, columns
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _latest(self) -> tuple[int, dict]:
        """Number and content of the latest manifest; 0 without one."""
        folder = self._fs.Path(f"{self.path}/manifests")
        files = folder.getFileSystem(self._conf)
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {"schema": None, "parts": []}
        return number, json.loads(self.spark.read.text(f"{self.path}/manifests/{number}", wholetext=True).first()["value"])

    def _publish(self, number: int, manifest: dict) -> bool:
        """Make a manifest visible; false if its number is taken."""
        draft = self._fs.Path(f"{self.path}/manifests/_{uuid.uuid4().hex}")
        stream = draft.getFileSystem(self._conf).create(draft)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 1)
        options[0] = getattr(self._fs.Options.Rename, "NONE")
        try:
            self._fs.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, self._fs.Path(f"{self.path}/manifests/{number}"), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.toString():
                return False
            raise
        return True

    def replace(self, rows: DataFrame, parts: list[tuple], whole: bool = False) -> None:
        """Replace ``parts`` (values of the part columns) by ``rows``, which hold no others. Other parts stay, unless ``whole`` is set."""
        version = uuid.uuid4().hex
        rows.sortWithinPartitions(*self.columns).write.partitionBy(*self.columns).parquet(f"{self.path}/data/{version}")
        replaced = {tuple(p) for p in parts}
        while True:
            # Another job may have replaced other parts in the meantime.
            number, manifest = self._latest()
            kept = [] if whole else [p for p in manifest["parts"] if tuple(p["part"]) not in replaced]
            manifest = {"schema": rows.schema.jsonValue(), "parts": kept + [{"part": list(p), "version": version} for p in sorted(replaced)]}
            if self._publish(number + 1, manifest):
                return

    def read(self) -> DataFrame:
        """All parts as of now."""
        number, manifest = self._latest()
        if not number:
            raise FileNotFoundError(f"no table at {self.path}")
        schema, versions = T.StructType.fromJson(manifest["schema"]), {}
        for p in manifest["parts"]:
            versions.setdefault(p["version"], []).append(reduce(and_, [F.col(c) == v for c, v in zip(self.columns, p["part"])]))
        frames = [self.spark.read.schema(schema).parquet(f"{self.path}/data/{version}").where(reduce(or_, wanted)).select(*schema.names)
                  for version, wanted in versions.items()]
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], schema)
