"""Loading mapped star tables into the warehouse.

A target is a catalog schema (tables written with `saveAsTable`), a JDBC
database, or a folder of Parquet tables. All mappings are checked before the
first write, and tables are written in dependency order: date, merchant,
location, customer, fraud, then the fact table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.operators import mapping


@dataclass
class WarehouseTarget:
    kind: str = "path"  # "path", "catalog" or "jdbc"
    location: str = ""  # folder, catalog schema name, or JDBC URL
    properties: dict[str, str] = field(default_factory=dict)  # JDBC connection properties
    schema_name: str = "dwh"

    def path(self, table: str) -> str:
        return os.path.join(self.location, self.schema_name, table)

    def read(self, spark, table: str) -> DataFrame:
        if self.kind == "catalog":
            return spark.table(f"{self.location or self.schema_name}.{table}")
        if self.kind == "jdbc":
            return spark.read.jdbc(self.location, f"{self.schema_name}.{table}", properties=self.properties)
        return spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        if self.kind == "catalog":
            df.write.mode(mode).saveAsTable(f"{self.location or self.schema_name}.{table}")
        elif self.kind == "jdbc":
            df.write.jdbc(self.location, f"{self.schema_name}.{table}", mode=mode, properties=self.properties)
        else:
            df.write.mode(mode).parquet(self.path(table))

    def replace_batch(self, df: DataFrame, table: str, batch: int) -> None:
        """Write a numbered batch to a table partitioned by `load_batch`. Writing the same
        batch again replaces it and leaves all others alone."""
        if self.kind == "jdbc":
            raise ValueError("a JDBC table has no batches that could be replaced")
        rows, spark = df.withColumn("load_batch", F.lit(batch)), df.sparkSession
        if self.kind == "path":
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("load_batch").parquet(self.path(table))
            return
        name = f"{self.location or self.schema_name}.{table}"
        if not spark.catalog.tableExists(name):
            rows.limit(0).write.partitionBy("load_batch").saveAsTable(name)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (load_batch = {batch}) SELECT * FROM {{rows}}", rows=df)


def map_star(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Warehouse tables from the six staging tables."""
    return map_tables(staging, schema.WAREHOUSE_LOAD_ORDER)


def map_tables(staging: dict[str, DataFrame], order: list[tuple]) -> dict[str, DataFrame]:
    """Warehouse tables from staging tables; raises on any missing source column
    before anything is written."""
    for staging_name, _, table_mapping in order:
        mapping.check_sources(staging[staging_name], table_mapping, staging_name)
    return {
        target: mapping.apply_mapping(staging[staging_name], table_mapping, staging_name)
        for staging_name, target, table_mapping in order
    }


def load_warehouse(staging: dict[str, DataFrame], target: WarehouseTarget, mode: str = "append") -> dict[str, DataFrame]:
    """Map and write the six tables in load order; `mode="overwrite"` replaces
    each target instead of appending (a rerun in append mode repeats rows)."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    mapped = map_star(staging)
    for _, table, _ in schema.WAREHOUSE_LOAD_ORDER:
        target.write(mapped[table], table, mode)
    return mapped
