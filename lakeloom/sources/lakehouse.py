"""Layered tables in the session catalog: bronze, silver and gold schemas with Parquet tables.

A :class:`Lakehouse` owns one folder (below the cluster's shared folder) and three
schemas. Writes go through explicit schema checks because Parquet tables, unlike a
transactional table format, would otherwise silently replace or reject schemas:

* ``overwrite``: replace all rows; with ``merge_schema`` the stored schema becomes
  old columns (old order) followed by new ones, and columns absent from the new rows
  read NULL. Without it, differing columns (names compared ignoring case) raise
  :class:`SchemaMismatchError` before anything is written.
* ``append``: add rows, keeping duplicates; new columns need ``merge_schema``.
* ``create``: fail with :class:`TableExistsError` when the table exists.

Overwrites write the new rows to a fresh folder and then repoint the table, so a
failed write leaves the previous table intact and readers never see half a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.session import fresh_dir

LAYERS = ("bronze", "silver", "gold")


class SchemaMismatchError(ValueError):
    """A write whose columns differ from the stored table's, without schema merge."""


class TableExistsError(RuntimeError):
    """A create of a table that already exists."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Lakehouse:
    """Three layer schemas under one storage folder.

    ``prefix`` keeps several lakehouses apart in one catalog (the layer ``silver``
    is stored as schema ``<prefix>silver``).
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lakehouse") -> "Lakehouse":
        """A new, empty lakehouse in its own folder with its own schema names."""
        tag = uuid.uuid4().hex[:8]
        return cls(spark, fresh_dir(spark, name), prefix=f"{name}_{tag}_")

    # -- names -----------------------------------------------------------------
    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{_quote(self.schema(layer))}.{_quote(table)}"

    def display_name(self, layer: str, table: str) -> str:
        return f"{layer}.{table}"

    # -- schemas ---------------------------------------------------------------
    def create_layers(self) -> None:
        """Create the layer schemas if absent; existing ones are left as they are."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote(self.schema(layer))} "
                f"LOCATION '{self.location}/{layer}'"
            )

    def list_tables(self, layer: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {_quote(self.schema(layer))}").collect()
        return sorted(r.tableName for r in rows if not r.isTemporary)

    def layer_listing(self) -> DataFrame:
        """One row per layer with its number of tables."""
        rows = [(layer, len(self.list_tables(layer))) for layer in LAYERS]
        return self.spark.createDataFrame(rows, "layer string, num_tables bigint")

    # -- tables ----------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _data_path(self, layer: str, table: str) -> str:
        return f"{self.location}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    def _register(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({ddl}) USING parquet LOCATION '{path}'")

    def _write_new(self, df: DataFrame, layer: str, table: str) -> None:
        path = self._data_path(layer, table)
        df.write.mode("errorifexists").parquet(path)
        self._register(layer, table, path, df.schema)

    def create(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Create a table holding ``df``; fail if a table of that name exists."""
        if self.exists(layer, table):
            raise TableExistsError(f"table {self.display_name(layer, table)} already exists")
        self._write_new(df, layer, table)
        return self.read(layer, table)

    def overwrite(self, df: DataFrame, layer: str, table: str, merge_schema: bool = False) -> DataFrame:
        """Replace the table's rows with ``df`` (creating it if needed)."""
        if not self.exists(layer, table):
            self._write_new(df, layer, table)
            return self.read(layer, table)
        stored = self.read(layer, table).schema
        target = merged_schema(stored, df.schema, merge_schema, self.display_name(layer, table))
        path = self._data_path(layer, table)
        conform(df, target).write.mode("errorifexists").parquet(path)
        self._add_columns(layer, table, stored, target)
        self._repoint(layer, table, path)
        return self.read(layer, table)

    def _add_columns(self, layer: str, table: str, stored: T.StructType, target: T.StructType) -> None:
        """Give the table the columns that ``target`` has after the stored ones; its rows read NULL there."""
        extra = target.fields[len(stored.fields):]
        if extra:
            cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in extra)
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({cols})")

    def _repoint(self, layer: str, table: str, path: str) -> None:
        """Let an existing table read the files in ``path``, in one step."""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.schema(layer)}.{table}")

    def append(self, df: DataFrame, layer: str, table: str, merge_schema: bool = False) -> DataFrame:
        """Add ``df``'s rows to the table, keeping duplicates; ``df`` may read the table itself."""
        if not self.exists(layer, table):
            return self.create(df, layer, table)
        stored = self.read(layer, table).schema
        target = merged_schema(stored, df.schema, merge_schema, self.display_name(layer, table))
        self._add_columns(layer, table, stored, target)
        conform(df, target).write.insertInto(self.name(layer, table), overwrite=False)
        self.spark.catalog.refreshTable(f"{self.schema(layer)}.{table}")
        return self.read(layer, table)

    def clone_if_absent(self, source: DataFrame, layer: str, table: str) -> DataFrame:
        """Seed ``layer.table`` as a full copy of ``source`` unless it exists already."""
        if not self.exists(layer, table):
            self._write_new(source, layer, table)
        return self.read(layer, table)

    def sql(self, text: str, tables: dict[str, tuple[str, str]] | None = None, **args) -> DataFrame:
        """Run SQL over stored tables; table names are bound safely, values as parameters.

        ``tables`` maps a marker to (layer, table): write ``IDENTIFIER(:marker)`` in the
        text where the table goes. Other keyword arguments bind ``:name`` values.
        """
        params = dict(args)
        for marker, (layer, table) in (tables or {}).items():
            params[marker] = f"{self.schema(layer)}.{table}"
        return self.spark.sql(text, args=params)

    # -- metadata --------------------------------------------------------------
    def describe(self, layer: str, table: str) -> DataFrame:
        """Columns of a stored table: position from 1, name, type and nullability."""
        schema = self.read(layer, table).schema
        rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
        return self.spark.createDataFrame(rows, "position int, col_name string, data_type string, nullable boolean")

    def file_detail(self, tables: list[tuple[str, str]]) -> DataFrame:
        """Per table: data files, bytes on storage and rows, from the files' own metadata."""
        parts = []
        for layer, table in tables:
            per_file = (
                self.read(layer, table)
                .select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
                .groupBy("p")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("s"))
            )
            parts.append(
                per_file.agg(
                    F.count("p").alias("num_files"),
                    F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
                    F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"),
                ).select(F.lit(self.display_name(layer, table)).alias("table_name"), "*")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def merged_schema(stored: T.StructType, incoming: T.StructType, merge: bool, label: str) -> T.StructType:
    """The schema a write of ``incoming`` gives a table stored as ``stored``.

    Names compare ignoring case. Without ``merge``, any column present on one side
    only is an error. With it, the result is the stored columns followed by the new
    ones. A column whose type differs is always an error.
    """
    old = {f.name.lower(): f for f in stored.fields}
    new = {f.name.lower(): f for f in incoming.fields}
    unknown = [f.name for f in incoming.fields if f.name.lower() not in old]
    missing = [f.name for f in stored.fields if f.name.lower() not in new]
    if not merge and (unknown or missing):
        raise SchemaMismatchError(
            f"schema mismatch writing {label}: unknown columns {unknown}, missing columns {missing}; "
            "write with schema merge to change the table's columns"
        )
    for k, f in new.items():
        if k in old and old[k].dataType != f.dataType:
            raise SchemaMismatchError(
                f"schema mismatch writing {label}: column {f.name} is {f.dataType.simpleString()}, "
                f"stored as {old[k].dataType.simpleString()}"
            )
    fields = [T.StructField(f.name, f.dataType, True) for f in stored.fields]
    fields += [T.StructField(new[k].name, new[k].dataType, True) for k in new if k not in old]
    return T.StructType(fields)


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select ``target``'s columns from ``df`` in order (ignoring case), NULL for absent ones."""
    have = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(_quote(have[f.name.lower()])) if f.name.lower() in have else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target.fields
        ]
    )
