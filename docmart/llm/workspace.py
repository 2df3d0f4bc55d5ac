"""Storage for an operator's intermediate tables, in a directory shared by all executors."""

from pyspark.sql import DataFrame

from docmart.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A scratch directory that cleans up shuffle files as soon as each write completes.

    Downstream steps read only the materialized table. Spark would otherwise retain the shuffle
    files, which are as large as the corpus, until its next garbage collection.
    """

    def save(self, df: DataFrame, fan_out: bool = False) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(df, fan_out)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def keep(self, df: DataFrame) -> DataFrame:
        """Save a result that outlives this workspace and can be read until the application ends."""
        return Workspace(self.spark).save(df)
