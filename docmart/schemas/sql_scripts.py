"""Generate SQL scripts that create, clear and drop the tables of each schema."""

from functools import partial

from pyspark.sql import DataFrame

from docmart.layout import Layout
from docmart.schemas.dialects import SQL_SERVER, Dialect
from docmart.schemas.to_layout import map_layouts


def build_sql_scripts(models: DataFrame, dialect: Dialect = SQL_SERVER) -> DataFrame:
    """Build ``create_script``, ``clear_script`` and ``drop_script`` for each schema.

    Parent tables are created first; child tables are cleared and dropped first. ``models`` is the
    output of ``relational_models``. The scripts target the tables that a database load populates.
    """
    output_schema = "create_script string, clear_script string, drop_script string"
    return map_layouts(models, partial(_render_scripts, dialect), output_schema)


def _render_scripts(dialect: Dialect, layout: Layout) -> tuple[str, ...]:
    scripts = (
        [
            statement
            for table in layout.tables
            for statement in dialect.create_statements(table)
        ],
        [f'DELETE FROM "{name}"' for name in reversed(layout.names)],
        [f'DROP TABLE IF EXISTS "{name}"' for name in reversed(layout.names)],
    )
    return tuple(
        "\n".join(f"{statement};" for statement in script) for script in scripts
    )
