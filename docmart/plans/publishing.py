"""Publish a store's tables and the standard views as permanent objects in the Spark catalog."""

from docmart.layout import Layout
from docmart.schemas.view_sql import standard_views
from docmart.sources.store import COMMITS, Store

_MANIFEST_SCHEMA = "version bigint, tables map<string, struct<writes: array<string>>>"


def publish_permanent_views(store: Store, layout: Layout, database: str) -> list[str]:
    """Register the tables and the standard views in ``database``, and return the view names.

    No data is copied. Each table is a view over its folders, filtered to those listed in the latest
    commit, so later imports appear automatically and uncommitted writes never do. The definitions
    last as long as the catalog, which is permanent with a metastore. Spark caches file listings per
    session, so long-lived readers should set ``spark.sql.metadataCacheTTLSeconds``.
    """
    spark = store.spark

    def create_external_table(
        name: str, columns: str, file_format: str, folder: str
    ) -> None:
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` ({columns}) USING {file_format} "
                "OPTIONS (recursiveFileLookup true) LOCATION :folder",
                {"folder": f"{store.root}/{folder}"},
            )

    location_args = {"folder": f"{store.root}/_catalog"}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :folder", location_args
    )
    create_external_table("store_commits", _MANIFEST_SCHEMA, "json", COMMITS)
    for table in layout.tables:
        columns = f"{table.schema}, file_id bigint"
        create_external_table(f"{table.name}_files", columns, "parquet", table.name)
        spark.sql(f"""
            CREATE OR REPLACE VIEW `{database}`.`{table.name}` AS
            SELECT * FROM `{database}`.`{table.name}_files`
            WHERE array_contains(
                (SELECT max_by(tables['{table.name}'].writes, version)
                 FROM `{database}`.store_commits WHERE _metadata.file_name LIKE '%.json'),
                split_part(_metadata.file_path, '/', -2)
            )""")
    views = standard_views(layout)
    for name, query in views.items():
        referenced_tables = (table for table in layout.names if f"`{table}`" in query)
        ctes = ", ".join(
            f"`{table}` AS (TABLE `{database}`.`{table}`)"
            for table in referenced_tables
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS WITH {ctes} {query}"
        )
    return list(views)
