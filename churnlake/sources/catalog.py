"""Layer databases and table writes.

Tables are Parquet under the layer's folder. Every replacement is written to a
new folder, to which the table's name then points: results read from an earlier
one stay readable, and a failed write leaves the old table as it was. A later
session finds the newest complete folder. Older folders are kept for whoever
still reads them. The root defaults to the session's warehouse directory.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import DEFAULT, TableNames
from churnlake.sources import fs

VERSION = "version-"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, the reliable checkpoint folder is set to a
    folder in the warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{warehouse_root(spark).rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


@dataclass
class Lakehouse:
    """The bronze, silver and gold databases of one deployment."""

    spark: SparkSession
    root: str
    names: TableNames = DEFAULT.tables

    @classmethod
    def from_session(cls, spark: SparkSession, root: str | None = None) -> Lakehouse:
        return cls(spark, (root or warehouse_root(spark)).rstrip("/"))

    def ensure_layers(self) -> None:
        """Create the three layer databases if they are missing."""
        for db in (self.names.bronze_db, self.names.silver_db, self.names.gold_db):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def path(self, db: str, name: str) -> str:
        return f"{self.root}/{db}.db/{name}"

    def qualified(self, db: str, name: str) -> str:
        return f"`{db}`.`{name}`"

    def replace(self, df: DataFrame, db: str, name: str, merge_schema: bool = False) -> DataFrame:
        """Replace table ``db.name`` with ``df``'s rows and return the stored table.

        With ``merge_schema`` the columns of the old table that ``df`` lacks
        are kept, as nulls, after ``df``'s own columns.
        """
        self.ensure_layers()
        old = self.newest(db, name) if merge_schema else None
        if old:
            have = set(c.lower() for c in df.columns)
            extra = [f for f in self.spark.read.parquet(old).schema.fields if f.name.lower() not in have]
            df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
        location = f"{self.path(db, name)}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(location)
        self._point(db, name, location)
        return self.spark.read.parquet(location)

    def append(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Append ``df``'s rows to ``db.name``, creating the table if needed."""
        self.ensure_layers()
        location = self.newest(db, name) or self.path(db, name)
        df.write.mode("append").parquet(location)
        self._point(db, name, location)
        return self.spark.read.parquet(location)

    def table(self, db: str, name: str) -> DataFrame:
        """The newest complete version of the stored table.

        Its name is made known to a session that lacks it, and otherwise left alone.
        """
        location = self.newest(db, name)
        if location is None:
            raise ValueError(f"no table {db}.{name} under {self.root}")
        if not self.spark.catalog.tableExists(f"{db}.{name}"):
            self.ensure_layers()
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(db, name)} USING parquet LOCATION '{location}'")
        return self.spark.read.parquet(location)

    def newest(self, db: str, name: str) -> str | None:
        """The folder of the table's newest complete version, or None without any."""
        path = self.path(db, name)
        versions = [v for v in fs.list_dirs(self.spark, path) if v.startswith(VERSION)]
        complete = [v for v in sorted(versions) if fs.exists(self.spark, f"{path}/{v}/_SUCCESS")]
        if complete:
            return f"{path}/{complete[-1]}"
        return path if fs.exists(self.spark, f"{path}/_SUCCESS") else None

    def _point(self, db: str, name: str, location: str) -> None:
        """Let the catalog's name stand for ``location``; the files of its old one stay.

        While the columns stay the same, whoever opens the table by name meanwhile
        finds the old or the new version, never none.
        """
        table = self.qualified(db, name)
        columns = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
        if self.spark.catalog.tableExists(f"{db}.{name}"):
            if columns(self.spark.table(table)) == columns(self.spark.read.parquet(location)):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.sql(f"REFRESH TABLE {table}")
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
