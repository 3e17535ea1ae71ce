"""Table locations: one Parquet dataset per table, ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..schemas import ALL_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table and project it onto its declared columns.

    Selecting the declared columns lets the scan prune everything else.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = ALL_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_path(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    schema = ALL_SCHEMAS.get(name) if name else None
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a file stream finds a dataset.

    A dataset stored as one file is streamed from its folder with a filter on
    its name; a dataset stored as a folder is streamed as it is.
    """
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


class Tables:
    """Lazy access to the tables of one folder, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
