"""Reading and writing tables.

Sources are read with their declared schema: a missing column or a column of
another type fails the load instead of silently becoming NULL.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import LEDGER_SCHEMAS, SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table does not have its declared columns and types."""


def _loose(dt: T.DataType) -> T.DataType:
    """The type with every nullability flag set, for comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_loose(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_loose(dt.keyType), _loose(dt.valueType), True)
    if isinstance(dt, T.TimestampNTZType):
        return T.TimestampType()
    return dt


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order; fail on a missing or mistyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif _loose(actual[f.name]) != _loose(f.dataType):
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(actual[f.name], T.TimestampNTZType):
            c = c.cast(T.TimestampType())
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Scan one source table of a folder of Parquet tables with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SOURCE_SCHEMAS.get(name) or LEDGER_SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


def read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan any Parquet table of the folder as it is (no declared schema)."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazily loaded source tables, by logical name.

    ``Tables(spark, data_dir)`` reads ``<data_dir>/<name>.parquet``;
    ``Tables.from_catalog(spark, database)`` reads catalog tables;
    ``Tables.of(spark, frames)`` wraps frames built elsewhere (tests, streams).
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, frames=None, database: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        conformed = {
            n: conform(df, SOURCE_SCHEMAS[n], n) if n in SOURCE_SCHEMAS else df
            for n, df in frames.items()
        }
        return cls(spark, None, conformed)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Tables":
        """Sources registered in the session catalog (``spark.table``), checked
        against their declared schemas when first used."""
        return cls(spark, None, None, database)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is not None:
                self._frames[name] = load_table(self.spark, name, self.data_dir)
            elif self.database is not None or self.spark.catalog.tableExists(name):
                qualified = f"{self.database}.{name}" if self.database else name
                df = self.spark.table(qualified)
                schema = SOURCE_SCHEMAS.get(name)
                self._frames[name] = conform(df, schema, name) if schema is not None else df
            else:
                raise KeyError(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged, self.database)


def source_load_summary(tables: Tables, names=SOURCE_TABLES) -> DataFrame:
    """Rows read, exact repeats and bad rows (NULL first column) per source.

    Each table is grouped on all of its columns once (NULLs compare equal), so
    one shuffle per table yields the row count, the distinct count and the bad
    rows together.
    """
    parts = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
                (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("exact_repeats"),
                F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0))
                .cast("long")
                .alias("bad_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def load_sources(
    spark: SparkSession, data_dir: str, quarantine_dir: str, register_views: bool = True
) -> tuple[Tables, DataFrame]:
    """Load the twelve sources with declared schemas.

    Bad rows (a NULL first column) are written to ``<quarantine_dir>/<table>``
    and kept out of the loaded tables; repeats stay in the loaded data. The
    summary is lazy: it groups every table on all of its columns, so callers
    that only need the tables never pay for it. The loaded tables are exposed as temporary
    views under their logical names. Returns the tables and the load summary.
    """
    raw = Tables(spark, data_dir)
    loaded = {}
    for name in SOURCE_TABLES:
        df = raw[name]
        loaded[name] = df.filter(F.col(df.columns[0]).isNotNull())
        if register_views:
            loaded[name].createOrReplaceTempView(name)

    def quarantine(name: str) -> None:
        df = raw[name]
        df.filter(F.col(df.columns[0]).isNull()).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, name)
        )

    # Twelve independent small jobs: submitted together, Spark runs them concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(quarantine, SOURCE_TABLES))
    return Tables(spark, data_dir, loaded), source_load_summary(raw)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines (``.jsonl``, ``.ndjson`` or a folder of them, as ``write_result``
    makes), or one ``.json`` file with a top-level array of objects.

    Other extensions are rejected. JSON Lines splits across tasks; an array is
    read by one task.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith((".jsonl", ".ndjson")) or is_folder(spark, path):
        return spark.read.json(path)
    if lower.endswith(".json"):
        return spark.read.option("multiLine", True).json(path)
    raise ValueError(f"unsupported file type: {path}")


def read_as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as if the table had come from a CSV export."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_result(df: DataFrame, path: str, fmt: str = "parquet", replace: bool = False) -> None:
    """Write a result table to ``path``.

    ``json`` writes JSON records, ``csv`` writes text with a header (NULL is an
    empty field), ``parquet`` keeps types. An existing path is an error unless
    ``replace`` is set, which callers use only for output folders they own.
    """
    mode = "overwrite" if replace else "errorifexists"
    w = df.write.mode(mode)
    if fmt == "json":
        w.option("ignoreNullFields", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    elif fmt == "csv":
        flat = df.select(
            *[
                (F.to_json(F.col(c)) if isinstance(df.schema[c].dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(c).cast("string")).alias(c)
                for c in df.columns
            ]
        )
        (
            flat.write.mode(mode)
            .option("header", True)
            .option("nullValue", "")
            .option("emptyValue", '""')
            # Values are written exactly; the CSV writer trims by default.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
