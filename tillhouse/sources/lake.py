"""The data mart's four storage layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder
from tillhouse.sources.schemas import REQUIRED_COLUMNS
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table

LAYER_NAMES = ("bronze", "silver", "gold", "audit")


class Layer:
    """A folder with one subfolder per table. Access tables by name, as in `layer["orders"]`."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = str(location).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, table: str) -> Table:
        if table not in self._tables:
            required = REQUIRED_COLUMNS.get(self.name, {}).get(table, ())
            self._tables[table] = Table(
                self.spark, f"{self.location}/{table}", required
            )
        return self._tables[table]

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table."""
        return self[table].read()

    def versions(self, tables: Iterable[str]) -> dict[str, int]:
        """Return the current `Table.version` of each given table."""
        return {table: self[table].version() for table in tables}

    def tables(self) -> list[Table]:
        """List all tables that have a folder in this layer."""
        return [self[name] for name in Folder(self.spark, self.location).children()]

    def create(self) -> None:
        """Create the layer's folder if it doesn't exist."""
        Folder(self.spark, self.location).create()


class Lake:
    """Raw copies (bronze), cleaned tables (silver), the star schema (gold) and logs (audit)."""

    def __init__(
        self, spark: SparkSession, *, bronze: str, silver: str, gold: str, audit: str
    ):
        self.spark = spark
        self.bronze = Layer(spark, "bronze", bronze)
        self.silver = Layer(spark, "silver", silver)
        self.gold = Layer(spark, "gold", gold)
        self.audit = Layer(spark, "audit", audit)
        self.layers = (self.bronze, self.silver, self.gold, self.audit)

    @classmethod
    def under(cls, spark: SparkSession, root: str, **overrides: str) -> "Lake":
        """Return a lake with its layers under `root`; `overrides` sets locations by layer name."""
        return cls(
            spark, **{name: f"{root}/{name}" for name in LAYER_NAMES} | overrides
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, deleted when the application exits."""
        return cls.under(spark, create_scratch_folder(spark))
