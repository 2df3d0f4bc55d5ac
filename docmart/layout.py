"""The relational layout of a feed: how XML elements map to tables and columns."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

# Special field sources, in addition to lowercase "@attribute" and "leaf" names.
OWN_TEXT = "#text"
CHOSEN_BRANCH = "#choice"
OWN_NAME = "#name"


@dataclass(frozen=True)
class ColumnDomain:
    """The data type and constraints of a column.

    ``data_type`` is a Spark type name, or ``time`` for a time of day stored as a string. ``checks``
    holds XSD facets and their values, such as ``("maxLength", "255")``.
    """

    data_type: str = "string"
    required: bool = False
    checks: tuple[tuple[str, str], ...] = ()

    @property
    def spark_type(self) -> str:
        return "string" if self.data_type == "time" else self.data_type


@dataclass(frozen=True)
class Field:
    """A data column. Names have no underscores, to avoid collisions with ID or derived columns."""

    name: str
    domain: ColumnDomain
    sources: tuple[str, ...]

    @property
    def is_attribute(self) -> bool:
        return all(source.startswith("@") for source in self.sources)


@dataclass(frozen=True)
class Table:
    """The table definition for one XML schema element.

    In addition to its fields, every table has ``row_id`` and ``parent_id``; the latter is null in
    root tables. ``branches`` lists the child elements of the table's XSD choice, if any.
    """

    name: str
    element: str
    parent: str | None = None
    fields: tuple[Field, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    branches: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def is_anchor(self) -> bool:
        """Whether this is a root table with no fields, serving only as a parent of other tables."""
        return self.parent is None and not self.fields

    @property
    def typed_columns(self) -> list[str]:
        return [f"`{field.name}` {field.domain.spark_type}" for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(["row_id bigint", "parent_id bigint", *self.typed_columns])

    def slot(self, column: str) -> int:
        """Return the index of a column in the table's fields."""
        return self.columns.index(column)

    def field(self, column: str) -> Field:
        return self.fields[self.slot(column)]


@dataclass(frozen=True)
class Layout:
    """All tables of a feed in topological order, parents before children."""

    tables: tuple[Table, ...]

    def __post_init__(self) -> None:
        declared = set()
        for table in self.tables:
            if table.name in declared:
                raise ValueError(f"table {table.name} is declared twice")
            if table.parent is not None and table.parent not in declared:
                raise ValueError(
                    f"table {table.name} comes before its parent {table.parent}"
                )
            declared.add(table.name)

    def __getitem__(self, name: str) -> Table:
        return self.tables[self.number(name)]

    @cached_property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    @cached_property
    def domains(self) -> list[ColumnDomain]:
        """The distinct domains across all columns. There are far fewer domains than columns."""
        return list(
            dict.fromkeys(
                field.domain for table in self.tables for field in table.fields
            )
        )

    @property
    def below_anchors(self) -> list[Table]:
        return [table for table in self.tables if not table.is_anchor]

    def number(self, name: str) -> int:
        """Return a table's index in the layout, which parsed records use to identify it."""
        return self.names.index(name)

    def children(self, name: str) -> list[Table]:
        return [table for table in self.tables if table.parent == name]

    def lineage(self, name: str) -> list[Table]:
        """Return the tables on the path from the root to the named table, inclusive."""
        table = self[name]
        return [table] if table.parent is None else [*self.lineage(table.parent), table]

    def level(self, name: str) -> int:
        return len(self.lineage(name)) - 1

    def children_first(self) -> list[Table]:
        """Return the tables deepest first, so truncating them in order never leaves orphan rows."""
        return sorted(
            self.tables, key=lambda table: (-self.level(table.name), table.name)
        )

    def without_defaults(self) -> Layout:
        """Return a copy with all fields optional, so missing values are stored as null."""

        def make_optional(field: Field) -> Field:
            return replace(field, domain=replace(field.domain, required=False))

        return Layout(
            tuple(
                replace(t, fields=tuple(map(make_optional, t.fields)))
                for t in self.tables
            )
        )
