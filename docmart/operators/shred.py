"""Flatten parsed files into rows. Ancestors are looked up within each file, without a join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.values import to_stored_value
from docmart.layout import Layout, Table
from docmart.operators import identity
from docmart.operators.documents import stored_texts


class Record:
    """Column expressions for the record of a known table at a given position in ``records``."""

    def __init__(self, layout: Layout, table: Table, position: Column):
        self.layout = layout
        self.table = table
        self.position = position
        self.struct = F.get("records", position)

    @property
    def number(self) -> Column:
        """The 1-based ordinal among the file's records of the same table, in document order."""
        return self.struct["number"]

    @property
    def sibling_no(self) -> Column:
        """The ordinal among records with the same parent and table."""
        return self.struct["sibling_no"]

    @property
    def texts(self) -> Column:
        """All raw values in column order, with nulls for missing values."""
        return self.struct["texts"]

    @property
    def stored_texts(self) -> Column:
        """All stored values as canonical strings, with defaults applied."""
        return stored_texts(self.layout, self.struct)

    @property
    def parent(self) -> Record:
        return self.ancestor(self.table.parent)

    @property
    def signature(self) -> Column:
        texts = self.stored_texts
        if self.table.unique_keys:
            columns = identity.get_identity_columns(self.table)
            key_texts = F.array(
                *(self.value(column).cast("string") for column in columns)
            )
            texts = identity.identity_values(key_texts, texts)
        return identity.signature(F.lit(self.table.name), texts)

    @property
    def key(self) -> Column:
        """The content key. For deep tables, ``merge.build_keyed_documents`` hashes far less."""
        lineage = identity.get_key_lineage(self.layout, self.table)
        return identity.content_key(
            F.concat(*(self.ancestor(t.name).signature for t in lineage))
        )

    def value(self, column: str) -> Column:
        """Return the stored value of ``column``, cast to its declared type."""
        text = F.get(self.texts, self.table.slot(column))
        return to_stored_value(text, self.table.field(column).domain)

    def ancestor(self, table_name: str) -> Record:
        """Return the ancestor in ``table_name``, or this record if it belongs to that table."""
        if table_name == self.table.name:
            return self
        position = F.get(self.struct["ancestors"], self.layout.level(table_name))
        return Record(self.layout, self.layout[table_name], position)


RecordProjection = Callable[[Record], Mapping[str, Column]]


def project_records(
    layout: Layout, table_names: Sequence[str], projection: RecordProjection
) -> Column:
    """Build an array with one ``projection`` struct per record of the given tables in the file."""

    def project_table(table_name: str) -> Column:
        def project_record(position: Column) -> Column:
            columns = projection(Record(layout, layout[table_name], position))
            return F.struct(*(value.alias(column) for column, value in columns.items()))

        positions = F.expr(f"""array_compact(transform(
            records, (record, at) -> if(record.table_no = {layout.number(table_name)}, at, NULL)
        ))""")
        return F.transform(positions, project_record)

    return F.concat(*map(project_table, table_names))


def shred(
    documents_df: DataFrame,
    layout: Layout,
    table_names: Sequence[str],
    projection: RecordProjection,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return one row per record of the given tables, with the ``keep`` and projected columns."""
    return documents_df.select(
        *keep, F.inline(project_records(layout, table_names, projection))
    )


def build_typed_columns(table: Table, texts_column: str = "texts") -> list[Column]:
    """Build a table's typed columns from an array of raw strings, applying defaults."""
    return [
        to_stored_value(F.get(texts_column, index), field.domain).alias(field.name)
        for index, field in enumerate(table.fields)
    ]


def build_unpack_exprs(table: Table, texts_column: str = "texts") -> list[str]:
    """Build SQL expressions that cast an array of canonical strings to a table's typed columns."""
    return [
        f"CAST({texts_column}[{index}] AS {field.domain.spark_type}) AS `{field.name}`"
        for index, field in enumerate(table.fields)
    ]
