"""The output store that jobs write to and consumers read from."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepwatch import files
from keepwatch.errors import StoreNotFoundError, TableNotFoundError
from keepwatch.runtime import unique_shared_path

# Standard CSV: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_CSV_ROWS_PER_FILE = 1_000_000
_LOAD_PROGRESS_NAME = "load_progress"


class Store:
    """Named outputs under one root: ``tables/`` (Parquet), ``csv/``, ``documents/`` (JSON) and ``models/``.

    Writing to an existing name overwrites only that output. The root defaults to a new directory
    under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else unique_shared_path(spark, "output")

    def path(self, *parts: str) -> str:
        """Return a path under the store root."""
        return files.join(self.root, *parts)

    def exists(self) -> bool:
        """Return whether the store root exists."""
        return files.exists(self.spark, self.root)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        path = self.path("tables", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def has_table(self, name: str) -> bool:
        """Return whether the table is committed and not pending a rewrite by an unfinished load."""
        return self._is_readable("tables", name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table. Raises ``StoreNotFoundError`` or ``TableNotFoundError`` if the store or table is missing."""
        return self.spark.read.parquet(self._readable_path("tables", name))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a directory of UTF-8 CSV files with headers. Nulls become empty fields and empty strings ``""``."""
        path = self.path("csv", name)
        df.write.mode("overwrite").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(path)
        return path

    def read_csv(self, name: str, schema: str | StructType) -> DataFrame:
        """Read back exactly what ``write_csv`` wrote."""
        # nullValue defaults to the empty string. With a unique sentinel, only unquoted empty fields are read as null.
        options = _CSV_OPTIONS | {
            "multiLine": True,
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
        }
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .csv(self._readable_path("csv", name))
        )

    def write_document(self, name: str, content: Any) -> str:
        """Write a small JSON document and return its path."""
        path = self.path("documents", f"{name}.json")
        files.write_text(
            self.spark, path, json.dumps(content, ensure_ascii=False, indent=2)
        )
        return path

    def read_document(self, name: str) -> Any:
        """Read a JSON document, or return None if it does not exist."""
        return files.read_json(self.spark, self.path("documents", f"{name}.json"))

    def record_progress(self, inputs: str | None, pending: Iterable[str]) -> None:
        """Record the outputs still pending for the load of ``inputs``. Pending outputs are hidden from readers."""
        self.write_document(
            _LOAD_PROGRESS_NAME, {"inputs": inputs, "pending": sorted(pending)}
        )

    def progress(self) -> tuple[str | None, set[str]]:
        """Return the inputs and pending outputs of the latest load."""
        state = self.read_document(_LOAD_PROGRESS_NAME) or {}
        return state.get("inputs"), set(state.get("pending", ()))

    def _is_readable(self, subdir: str, name: str) -> bool:
        return (
            files.is_committed(self.spark, self.path(subdir, name))
            and name not in self.progress()[1]
        )

    def _readable_path(self, subdir: str, name: str) -> str:
        if not self.exists():
            raise StoreNotFoundError(
                f"There is no analytics store at {self.root}. Run the load first."
            )
        if not self._is_readable(subdir, name):
            raise TableNotFoundError(
                f"{name} has not been written to {self.root}. Run the job that publishes it."
            )
        return self.path(subdir, name)
