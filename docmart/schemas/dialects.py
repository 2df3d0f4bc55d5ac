"""SQL dialects that render a layout's tables, shared by the script generator and the loader.

In the database, each row is identified by its content key, stored as 32 hex digits.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from docmart.layout import ColumnDomain, Field, Table
from docmart.schemas.value_types import MAX_WIDTH

# Comparison operator used in the CHECK constraint for each facet.
_LENGTH_OPERATORS = {"length": "=", "minLength": ">=", "maxLength": "<="}
_RANGE_OPERATORS = {
    "minInclusive": ">=",
    "minExclusive": ">",
    "maxInclusive": "<=",
    "maxExclusive": "<",
}
# Upper bound, in characters, on the width of a number, date or time in an index key.
_TYPED_WIDTH = 32


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates, type mappings and index limits.

    ``insert`` must be a no-op if a row with the same ``row_id`` exists. ``types`` maps the type
    names that differ from Spark's. A unique key applies only to rows with no null key columns. If
    ``max_key_chars`` is set, wider or nullable keys are indexed through a ``key_hash`` column.
    """

    create: str = "CREATE TABLE IF NOT EXISTS {table} ({columns})"
    unique: str = 'CREATE UNIQUE INDEX IF NOT EXISTS "{name}" ON {table} ({columns})'
    insert: str = (
        "INSERT INTO {table} ({columns}) VALUES ({marks}) ON CONFLICT (row_id) DO NOTHING"
    )
    mark: str = "?"
    bounded_text: str = "varchar({width})"
    text_length: str = "length(rtrim({column}))"
    types: Mapping[str, str] = field(default_factory=lambda: {"string": "text"})
    max_key_chars: int | None = None
    key_hash: str = ""
    key_hash_part: str = ""

    def create_statements(self, table: Table) -> list[str]:
        """Return idempotent DDL that creates the table with its keys and check constraints."""
        foreign_key = (
            f' NOT NULL REFERENCES "{table.parent}" (row_id)' if table.parent else ""
        )
        definitions = [
            "row_id char(32) NOT NULL PRIMARY KEY",
            f"parent_id char(32){foreign_key}",
        ]
        definitions += map(self._column, table.fields)
        indexes = []
        for key_number, key in enumerate(table.unique_keys, start=1):
            columns = ", ".join(f'"{name}"' for name in key)
            if self._needs_hash([table.field(name).domain for name in key]):
                columns = f"key_hash_{key_number}"
                values = " + ".join(
                    self.key_hash_part.format(column=f'"{name}"') for name in key
                )
                definitions.append(self.key_hash.format(name=columns, values=values))
            name = f"{table.name}_key_{key_number}"
            indexes.append(
                self.unique.format(name=name, table=f'"{table.name}"', columns=columns)
            )
        definitions += (
            check for column in table.fields for check in self._checks(column)
        )
        body = "".join(f"\n    {ddl}," for ddl in definitions).removesuffix(",") + "\n"
        return [self.create.format(table=f'"{table.name}"', columns=body), *indexes]

    def insert_statement(self, table: Table) -> str:
        columns = ["row_id", "parent_id", *(f'"{name}"' for name in table.columns)]
        placeholders = ", ".join([self.mark] * len(columns))
        return self.insert.format(
            table=f'"{table.name}"', columns=", ".join(columns), marks=placeholders
        )

    def _column(self, column: Field) -> str:
        domain = column.domain
        width = _max_width(column.domain)
        data_type = self.types.get(domain.spark_type, domain.spark_type)
        if domain.spark_type == "string" and width:
            data_type = self.bounded_text.format(width=width)
        return f'"{column.name}" {data_type}{" NOT NULL" * domain.required}'

    def _checks(self, column: Field) -> Iterator[str]:
        for facet, argument in column.domain.checks:
            operand = f'"{column.name}"'
            if facet in _LENGTH_OPERATORS:
                operand = self.text_length.format(column=operand)
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", argument):
                argument = "'" + argument.replace("'", "''") + "'"
            yield f"CHECK ({operand} {(_LENGTH_OPERATORS | _RANGE_OPERATORS)[facet]} {argument})"

    def _needs_hash(self, domains: list[ColumnDomain]) -> bool:
        if self.max_key_chars is None:
            return False
        widths = [_max_width(domain) if domain.required else None for domain in domains]
        return None in widths or sum(widths) > self.max_key_chars


SQLITE = Dialect()
# A SQL Server unique index is limited to 1,700 bytes, cannot include unbounded text, and allows
# only one null. If a missing value makes the key hash null, fall back to hashing the unique row_id.
SQL_SERVER = Dialect(
    create="IF OBJECT_ID(N'{table}') IS NULL CREATE TABLE {table} ({columns})",
    unique=(
        "IF INDEXPROPERTY(OBJECT_ID(N'{table}'), N'{name}', 'IndexID') IS NULL "
        'CREATE UNIQUE INDEX "{name}" ON {table} ({columns})'
    ),
    insert=(
        "MERGE {table} WITH (HOLDLOCK) AS stored USING (VALUES ({marks})) AS sent ({columns}) "
        "ON stored.row_id = sent.row_id "
        "WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({columns});"
    ),
    bounded_text="nvarchar({width})",
    text_length="LEN({column})",
    types={
        "string": "nvarchar(max)",
        "boolean": "bit",
        "tinyint": "smallint",
        "float": "real",
        "double": "float",
        "timestamp_ntz": "datetime2",
    },
    max_key_chars=850,
    key_hash=(
        "{name} AS (CAST(coalesce(HASHBYTES('SHA2_256', {values}), HASHBYTES('SHA2_256', row_id)) "
        "AS binary(32))) PERSISTED"
    ),
    key_hash_part="HASHBYTES('SHA2_256', CAST({column} AS varbinary(max)))",
)


def _max_width(domain: ColumnDomain) -> int | None:
    """Return a value's maximum width in characters, or None if its column must be unbounded."""
    if domain.data_type != "string":
        return _TYPED_WIDTH
    checks = dict(domain.checks)
    width = checks.get("length") or checks.get("maxLength") or ""
    return (
        max(int(width), 1)
        if width.strip().isdecimal() and int(width) <= MAX_WIDTH
        else None
    )
