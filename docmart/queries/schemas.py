"""Relational models derived from the schemas in ``schema_files`` and ``schema_set_files``."""

from pyspark.sql import DataFrame, SparkSession

from docmart.schemas import artifacts, catalog, corpus, sets
from docmart.schemas.sql_scripts import build_sql_scripts
from docmart.schemas.to_layout import relational_models
from docmart.scratch import Scratch, materialize
from docmart.sources.store import Store
from docmart.sources.tables import read_documents, read_table


def schema_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each schema's global elements and types, writing the results as text and JSON."""
    return corpus.write_summaries(_files(spark, data_dir), Store(spark, out_dir))


def schema_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables, primary keys and parent references derived from each schema."""
    return catalog.tables(_read_schemas(spark, data_dir))


def schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns and their nullability, merging conflicting declarations."""
    return catalog.columns(_read_schemas(spark, data_dir)).select(
        "schema_id",
        "table_path",
        "column_key",
        "declarations",
        "is_nullable",
        "built_in",
    )


def schema_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each declared value to a SQL type, with length, precision and scale from its facets."""
    return catalog.typed_values(_read_schemas(spark, data_dir))


def schema_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the length and range constraints defined by each schema."""
    return catalog.check_rules(_read_schemas(spark, data_dir))


def schema_unique_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unique keys used to detect existing rows during import."""
    return catalog.unique_keys(_read_schemas(spark, data_dir)).selectExpr(
        "schema_id", "table_path", "array_join(key_columns, ',') AS key_columns"
    )


def schema_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's depth in its schema's hierarchy and a safe deletion order."""
    return catalog.dependency_levels(_read_schemas(spark, data_dir))


def schema_namespace_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate root table names that disambiguate identical element names across namespaces."""
    return corpus.root_table_names(_files(spark, data_dir))


def schema_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields added, removed or changed in each new schema version."""
    return corpus.detect_schema_drift(_files(spark, data_dir))


def generate_schema_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each feed version's model: tables, columns, keys, checks, views and document types."""
    return artifacts.write_models(_files(spark, data_dir), Store(spark, out_dir))


def schema_example_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a skeleton document per global element to show senders the expected structure."""
    return artifacts.example_documents(_read_schemas(spark, data_dir))


def schema_sql_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL Server scripts that create, clear and drop each schema's tables."""
    return build_sql_scripts(
        relational_models(materialize(_read_schemas(spark, data_dir)))
    )


def schema_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the single-file schemas that an import would reject, with each error and its cause."""
    return catalog.read_schema_errors(_files(spark, data_dir))


def resolve_schema_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve multi-file schemas and return each field with its declaring file, or the error."""
    files = read_table(spark, data_dir, "schema_set_files")
    return sets.schema_set_values(sets.read_schema_sets(files, Scratch(spark)))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "schema_files")


def _read_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_declarations(_files(spark, data_dir))
