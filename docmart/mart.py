"""DataFrame access to the related tables of a feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.layout import Layout, Table
from docmart.operators.frames import union_all


class Mart:
    """Tables keyed by name, each with ``row_id``, ``parent_id`` and the columns of its layout.

    Tables written by the importer also have each row's source ``file_id``. ``load`` is called
    lazily on first access to a table, so a report only plans the tables it reads.
    """

    def __init__(
        self, spark: SparkSession, layout: Layout, load: Callable[[Table], DataFrame]
    ):
        self.spark = spark
        self.layout = layout
        self._load = load
        self._loaded: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(self.layout[name])
        return self._loaded[name]

    def frames(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        return {table.name: self[table.name] for table in tables}

    def sql(self, query: str) -> DataFrame:
        """Run a query that references mart tables in backticks, leaving no temp views behind."""
        referenced = [name for name in self.layout.names if f"`{name}`" in query]
        frames = {f"table_{i}": self[name] for i, name in enumerate(referenced)}
        ctes = ", ".join(
            f"`{name}` AS (TABLE {{{key}}})" for name, key in zip(referenced, frames)
        )
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} {escaped_query}", **frames)

    def links(self, tables: Iterable[Table], *columns: str) -> DataFrame:
        """Union ``tables``, selecting ``table_name``, ``row_id``, ``parent_id`` and ``columns``.

        Sibling tables are joined to their parent in this form, so the parent is shuffled only once.
        """
        return union_all(
            self[name].selectExpr(
                f"'{name}' AS table_name", "row_id", "parent_id", *columns
            )
            for name in self.frames(tables)
        )

    def inherit(
        self, name: str, ancestor: str, values: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a table to ``values`` from an ancestor any number of levels up.

        ``values`` holds the ancestor's ``row_id`` and columns that the table itself lacks. These
        are propagated level by level, so the largest table, at the bottom, is shuffled only once.
        Each side of each join gets its own shuffle, which lets adaptive query execution split
        partitions skewed by a parent with many children.
        """
        inherited_columns = [column for column in values.columns if column != "row_id"]
        for table in self.layout.lineage(name)[self.layout.level(ancestor) + 1 :]:
            parents = values.select(
                F.col("row_id").alias("parent_id"), *inherited_columns
            )
            children = self[name] if table.name == name else self.links([table])
            values = children.join(parents, "parent_id", how)
        return values
