"""Access the raw input tables by name."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.csv import read_csv
from tallyforge.sources.files import join_path
from tallyforge.sources.schemas import RAW_SCHEMAS

# Jobs accept any name-to-DataFrame mapping, so a plain dict of catalog tables also works.
Tables = Mapping[str, DataFrame]


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return ``<folder>/<name>.<format>``, which may be a file or a folder of part files."""
    return join_path(folder, f"{name}.{file_format}")


class RawTables(Mapping[str, DataFrame]):
    """The raw tables in a folder, read with their declared schemas.

    Tables are loaded lazily on first access, so the folder only needs to contain those a job
    reads. ``single_line`` names the CSV tables that have no quoted line breaks and are splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        single_line: Collection[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._file_format = file_format
        self._single_line = single_line
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)

    def path_of(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self._folder, name, self._file_format)

    def _open(self, name: str) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        path = self.path_of(name)
        if self._file_format == "csv":
            return read_csv(self._spark, path, schema, name in self._single_line)
        return self._spark.read.schema(schema).format(self._file_format).load(path)


def get_lookup_entries(lookup_df: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct entries of one lookup list (region, product, item or constituent)."""
    return (
        lookup_df.filter(F.col("list_name") == list_name).drop("list_name").distinct()
    )
