"""Discovering the base tables of a schema.

A schema is either a catalog database (its views and temporary views are
skipped) or a folder whose entries are tables stored as parquet (a file or
folder per table, named ``<table>`` or ``<table>.parquet``). Tables whose name
starts with ``dq_`` belong to colscope itself and are skipped, as are names
matching any ``exclude`` glob. Discovery runs on every call, so added or
dropped tables and changed schemas are always seen.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession

OWN_PREFIX = "dq_"


def _keep(name: str, include, exclude) -> bool:
    if name.startswith(OWN_PREFIX):
        return False
    if include is not None and name not in include:
        return False
    return not any(fnmatch.fnmatchcase(name, pattern) for pattern in exclude)


def list_folder_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """``{table name: path}`` for the parquet tables stored in ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        table = name[: -len(".parquet")] if name.endswith(".parquet") else name
        if status.isDirectory() or name.endswith(".parquet"):
            found[table] = status.getPath().toString()
    return dict(sorted(found.items()))


def discover_tables(spark: SparkSession, folder: str | None = None, database: str | None = None,
                    include: list[str] | tuple[str, ...] | None = None,
                    exclude: list[str] | tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """``{table name: DataFrame}`` for every base table of a folder or database."""
    tables: dict[str, DataFrame] = {}
    if folder is not None:
        for name, path in list_folder_tables(spark, folder).items():
            if _keep(name, include, exclude):
                tables[name] = spark.read.parquet(path)
        return _ordered(tables, include)
    for t in spark.catalog.listTables(database):
        if t.isTemporary or (t.tableType or "").upper() == "VIEW":
            continue
        if _keep(t.name, include, exclude):
            qualified = f"`{t.database}`.`{t.name}`" if t.database else f"`{t.name}`"
            tables[t.name] = spark.table(qualified)
    return _ordered(tables, include)


def _ordered(tables: dict[str, DataFrame], include) -> dict[str, DataFrame]:
    if include is None:
        return dict(sorted(tables.items()))
    return {name: tables[name] for name in include if name in tables}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of a folder, stored as ``<name>.parquet`` or ``<name>``."""
    tables = list_folder_tables(spark, folder)
    if name not in tables:
        raise FileNotFoundError(f"no table {name!r} in {folder}")
    return spark.read.parquet(tables[name])
