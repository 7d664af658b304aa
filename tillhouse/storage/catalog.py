"""Named views, with one catalog namespace per warehouse layer."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.functions.text import sql_literal
from tillhouse.storage.files import OwnedFolder


@dataclass(frozen=True)
class Catalog:
    """Publishes views as ``<prefix><layer>.<name>``; namespaces are located under ``root``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def private_to(cls, run_folder: OwnedFolder) -> "Catalog":
        """Create a catalog with run-scoped namespaces, so that an ad hoc job never replaces a production view."""
        return cls(run_folder.spark, run_folder.path, prefix=f"{run_folder.name}_")

    def name(self, layer: str, view: str) -> str:
        return f"{self.prefix}{layer}.{view}"

    def publish(self, layer: str, view: str, query: str) -> str:
        """Create or replace a view and return its qualified name.

        The view stores its SQL text and is resolved on every use, so it reflects changes to its sources.
        """
        location = sql_literal(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")
        return self.name(layer, view)
