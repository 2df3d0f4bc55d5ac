"""Tests for XSD-derived layouts, generated models and example documents."""

import re
import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docmart.feeds import EXPORT_FEED, ITEM_FEED, SLIDE_FEED
from docmart.layout import Layout, Table
from docmart.operators.documents import validate_documents
from docmart.plans import own_schema
from docmart.plans.gate import QUARANTINE
from docmart.plans.importer import Importer
from docmart.queries import schemas as schema_queries
from docmart.schemas import artifacts, catalog
from docmart.schemas.dialects import SQLITE
from docmart.schemas.sql_scripts import build_sql_scripts
from docmart.schemas.to_layout import (
    layout_from_file,
    layout_from_xsd,
    relational_models,
)
from docmart.sources.tables import read_table
from docmart.sources.xml_records import local_name, parse_xml
from docmart.sources.xsd_declarations import SchemaReader
from docmart.sources.xsd_files import SchemaError
from tests.support import schema_model
from tests.support.results import as_files, assert_same_rows, table_rows
from tests.support.samples import export, list_schema, requisition, schema


@pytest.mark.parametrize(
    ("feed", "layout"), [("export", EXPORT_FEED), ("item", ITEM_FEED)]
)
def test_built_in_layouts_match_xsds(spark, sample_dir, feed, layout):
    [xsd] = [
        row["content"]
        for row in table_rows(sample_dir, "schema_files")
        if row["feed"] == feed
    ]
    assert layout_from_xsd(spark, xsd) == layout


def test_slide_layout_matches_xsd(spark, sample_dir):
    [row] = [
        row
        for row in table_rows(sample_dir, "schema_set_files")
        if row["feed"] == "slide"
    ]
    assert layout_from_xsd(spark, row["content"]) == SLIDE_FEED


def test_lossy_schema_is_rejected_with_reason(spark):
    recursive_type = """<xs:complexType name="N">
        <xs:all><xs:element name="Sub" type="N"/></xs:all></xs:complexType>"""
    bodies = {
        ("recursive", "N can contain itself"): recursive_type,
        ("unresolved", "type N in the schema"): "",
        ("missing_file", "n.xsd"): '<xs:include schemaLocation="./n.xsd"/>',
    }
    xsds = [
        schema(f'{body}<xs:element name="Node" type="N"/>') for body in bodies.values()
    ]
    for error, xsd in zip(bodies, xsds):
        with pytest.raises(SchemaError, match=": ".join(error)):
            layout_from_xsd(spark, xsd)
    files_df = spark.createDataFrame(
        enumerate([*xsds, list_schema("")]), ["schema_id", "content"]
    )
    assert_same_rows(
        catalog.read_schema_errors(files_df),
        [(i, *error) for i, error in enumerate(bodies)],
    )


def test_multi_file_schema_is_fully_imported(spark, store, tmp_path):
    (tmp_path / "shared parts").mkdir()
    (tmp_path / "main.xsd").write_text(
        schema(
            """
        <xs:include schemaLocation="shared parts/box.xsd"/><xs:element name="Box" type="B"/>"""
        )
    )
    (tmp_path / "shared parts" / "box.xsd").write_text(schema("""
        <xs:include schemaLocation="../main.xsd"/><xs:complexType name="B"><xs:sequence>
          <xs:element name="Size" type="xs:int" maxOccurs="3"/>
        </xs:sequence></xs:complexType>"""))
    importer = Importer(store, layout_from_file(spark, f"{tmp_path}/main.xsd"))
    importer.import_files(as_files(spark, "<Box><Size>4</Size><Size>05</Size></Box>"))
    assert importer.layout.names == ["Box", "BoxSize"]
    assert_same_rows(
        store.read("BoxSize").select("parent_id", "size"), [(1, 4), (1, 5)]
    )


def test_bounds_are_compared_by_value_for_all_numeric_types(spark):
    types = (
        """int long integer positiveInteger nonNegativeInteger short byte unsignedByte
               unsignedShort unsignedInt unsignedLong decimal float double""".split()
    )
    bounds = dict.fromkeys(types, (5, 100))
    bounds |= dict.fromkeys(["negativeInteger", "nonPositiveInteger"], (-100, -5))
    attributes = "".join(
        f'<xs:attribute name="{name}"><xs:simpleType><xs:restriction base="xs:{name}">'
        f'<xs:minInclusive value="{low}"/><xs:maxInclusive value="{high}"/>'
        "</xs:restriction></xs:simpleType></xs:attribute>"
        for name, (low, high) in bounds.items()
    )
    magnitudes = (4, 5, 10, 99, 100, 101, 70000, 2**64 - 1)
    values = [sign * magnitude for sign in (1, -1) for magnitude in magnitudes]
    expected = [
        (f'<List><Entry {name}="{value}"/></List>', low <= value <= high)
        for name, (low, high) in bounds.items()
        for value in values
    ]
    files_df = as_files(spark, *(document for document, _ in expected))
    validated_df = validate_documents(
        files_df, layout_from_xsd(spark, list_schema(attributes)), ["content"]
    )
    assert_same_rows(validated_df.selectExpr("content", "reason IS NULL"), expected)


@pytest.mark.parametrize("xsd", ["<xs:schema", schema("")])
def test_schema_without_tables_is_rejected(spark, xsd):
    with pytest.raises(ValueError):
        layout_from_xsd(spark, xsd)


def test_layout_requires_parents_first_and_unique_names():
    root = Table("A", "a")
    for tables in [(root, root), (replace(root, name="B", parent="A"), root)]:
        with pytest.raises(ValueError):
            Layout(tables)


def test_reader_resolves_references_groups_and_extensions():
    reader = SchemaReader(schema("""
        <xs:element name="note" type="xs:int"/>
        <xs:attributeGroup name="Marks"><xs:attribute name="mark"/></xs:attributeGroup>
        <xs:group name="Either"><xs:choice>
          <xs:element ref="note" maxOccurs="2"/><xs:element name="price" type="Price"/>
        </xs:choice></xs:group>
        <xs:complexType name="Price"><xs:simpleContent>
          <xs:extension base="xs:decimal"><xs:attribute name="unit"/></xs:extension>
        </xs:simpleContent></xs:complexType>
        <xs:complexType name="Base"><xs:attributeGroup ref="Marks"/></xs:complexType>
        <xs:complexType name="Part"><xs:complexContent><xs:extension base="Base"><xs:sequence>
          <xs:group ref="Either"/>
        </xs:sequence></xs:extension></xs:complexContent></xs:complexType>
        <xs:element name="part" type="Part"/>"""))
    actual = [
        ("/".join(d.names), d.built_in, d.is_table, d.in_choice)
        for d in reader.declarations()
    ]
    assert actual == [
        ("note", "int", True, False),
        ("part", None, True, False),
        ("part/mark", "string", False, False),
        ("part/note", "int", True, True),
        ("part/price", "string", False, True),
    ]


def test_dependency_levels_are_capped_for_deeply_nested_schema(spark):
    opening_tags = '<xs:element name="e"><xs:complexType><xs:sequence>'
    deep_xsd = schema(
        opening_tags * 400 + "</xs:sequence></xs:complexType></xs:element>" * 400
    )
    files_df = spark.createDataFrame(
        [(1, deep_xsd)], "schema_id bigint, content string"
    )
    levels_df = catalog.dependency_levels(catalog.read_declarations(files_df)).drop(
        "delete_order"
    )
    assert_same_rows(
        levels_df, [(1, "e" * (depth + 1), min(depth, 100)) for depth in range(400)]
    )


def test_all_types_are_cast_defaulted_and_validated(spark, store):
    types = {
        "short": (" +7 ", 7, 0),
        "unsignedByte": ("200", 200, 0),
        "decimal": ("-1.0000005", Decimal("-1.000001"), Decimal(0)),
        "double": ("1.5e3", 1500.0, 0.0),
        "boolean": ("TRUE", True, False),
        "date": ("2024-02-29", date(2024, 2, 29), date(1900, 1, 1)),
        "dateTime": (
            "2024-03-10T02:30:00",
            datetime(2024, 3, 10, 2, 30),
            datetime(1900, 1, 1),
        ),
        "time": ("23:59:00", "23:59:00", "00:00:00"),
        "string": (" as is ", " as is ", ""),
    }
    elements = "".join(
        f'<xs:element name="{name}" type="xs:{name}"/>' for name in types
    )
    layout = layout_from_xsd(spark, list_schema(f"<xs:all>{elements}</xs:all>"))
    populated_entry = "".join(
        f"<{name}>{text}</{name}>" for name, (text, _, _) in types.items()
    )
    entries = [populated_entry, "", "<short>40000</short>", "<time>24:00:00</time>"]

    documents = (f"<List><Entry>{entry}</Entry></List>" for entry in entries)
    Importer(store, layout, audit=True).import_files(as_files(spark, *documents))

    _, cast_values, defaults = zip(*types.values())
    assert_same_rows(store.read("ListEntry").select(*types), [cast_values, defaults])
    rejected_df = store.read(QUARANTINE).select("file_id", "reason")
    assert_same_rows(rejected_df, [(3, "bad_number"), (4, "bad_value")])


def test_generated_views_and_document_types_are_valid(spark, sample_dir, store):
    files_df = read_table(spark, sample_dir, "schema_files").filter(
        "feed IN ('export', 'item')"
    )
    model = {
        (p.kind, p.name): p.definition
        for p in artifacts.write_models(files_df, store).collect()
    }

    assert model["column", "RootItem.amount"] == "DECIMAL(18,6) NOT NULL"
    assert model["check", "RootItem.amount.maxExclusive"] == "maxExclusive 100000"
    assert model["unique_key", "RootItem.1"] == "id"
    assert model["foreign_key", "RootItemTag"] == "parent_id REFERENCES RootItem"
    session = spark.newSession()
    for table in EXPORT_FEED.tables + ITEM_FEED.tables:
        assert table.schema in model["table", table.name]
        session.createDataFrame([], table.schema).createTempView(table.name)
    views = {name: text for (kind, name), text in model.items() if kind == "view"}
    for definition in views.values():
        session.sql(definition.replace("REPLACE VIEW", "REPLACE TEMP VIEW"))
    assert session.table("vw_RootItem_WithCounts").columns[-2:] == [
        "tag_count",
        "state_count",
    ]
    parsed_col = F.from_xml(
        F.lit(export(requisition("7", "M1"))), model["document_type", "DSET"]
    )
    [requisition_row] = spark.range(1).select(parsed_col).head()[0].REKV
    assert (requisition_row["_rekvnr"], requisition_row.MATE[0].DIAG[0].SNOMEDKODE) == (
        "7",
        "M1",
    )


def test_model_resolves_includes_only_within_same_feed_version(spark, store):
    main_xsd = schema(
        '<xs:include schemaLocation="t.xsd"/><xs:element name="Box" type="B"/>'
    )
    types_xsd = schema(
        """<xs:element name="Label" type="xs:int"/>
        <xs:complexType name="B"><xs:attribute name="size" type="xs:short"/></xs:complexType>"""
    )
    rows = [
        (1, "f", 1, "m.xsd", main_xsd),
        (2, "f", 1, "t.xsd", types_xsd),
        (3, "f", 2, "m.xsd", main_xsd),
    ]
    columns = ["schema_id", "feed", "feed_version", "file_name", "content"]
    model_df = artifacts.write_models(spark.createDataFrame(rows, columns), store)
    assert_same_rows(
        model_df.filter("kind IN ('column', 'fault')").select(
            "schema_id", "name", "definition"
        ),
        [
            (1, "Box.size", "SMALLINT"),
            (2, "Label.label", "BIGINT NOT NULL"),
            (3, "missing_file", "t.xsd"),
        ],
    )


def test_generated_scripts_enforce_key_and_check_constraints(spark, sample_dir):
    declarations_df = catalog.read_declarations(
        read_table(spark, sample_dir, "schema_files")
    )
    for scripts in build_sql_scripts(
        relational_models(declarations_df), SQLITE
    ).collect():
        with closing(sqlite3.connect(":memory:")) as conn:
            conn.execute("PRAGMA foreign_keys = ON")
            conn.executescript(scripts.create_script)
            if '"RootItem"' in scripts.create_script:
                insert = "INSERT INTO RootItem VALUES (?, ?, ?, NULL, ?, ?, NULL, 0, '2024-01-01')"
                conn.execute("INSERT INTO Root VALUES (1, NULL)")
                conn.execute(insert, (2, 1, "i1", "AB", 5))
                for invalid_row in [
                    (9, "i2", "AB", 5),
                    (1, "i1", "AB", 5),
                    (1, "i2", "A", 5),
                ]:
                    with pytest.raises(sqlite3.IntegrityError):
                        conn.execute(insert, (3, *invalid_row))
            conn.executescript(scripts.clear_script + scripts.drop_script)
            assert conn.execute("SELECT name FROM sqlite_master").fetchall() == []


def test_sql_server_keys_use_only_indexable_columns(spark, sample_dir):
    keys = []
    for scripts in schema_queries.schema_sql_scripts(spark, sample_dir).collect():
        for table_ddl in scripts.create_script.split("CREATE TABLE"):
            column_types = dict(re.findall(r"(?m)^    (\S+) (.*?),?$", table_ddl))
            for key in re.findall(r"CREATE UNIQUE INDEX .* \((.*)\);", table_ddl):
                keys.append([column_types[column] for column in key.split(", ")])
    hash_keys = [key for key in keys if key[0].endswith("AS binary(32))) PERSISTED")]
    assert hash_keys and len(keys) == len(
        list(schema_model.schema_unique_constraints(sample_dir))
    )
    for key in (key for key in keys if key not in hash_keys):
        assert all(
            column.endswith("NOT NULL") and "max" not in column for column in key
        )
        assert sum(map(int, re.findall(r"nvarchar\((\d+)", str(key)))) <= 850


def test_model_includes_all_catalog_tables_and_columns(spark, data_dir):
    model_df = schema_queries.generate_schema_model(spark, data_dir)
    counts = dict(model_df.groupBy("kind").count().collect())
    assert counts["table"] == len(list(schema_model.schema_tables(data_dir)))
    assert counts["column"] == len(list(schema_model.schema_columns(data_dir)))
    assert counts["unique_key"] == len(
        list(schema_model.schema_unique_constraints(data_dir))
    )
    assert model_df.select("schema_id", "kind", "name").distinct().count() == sum(
        counts.values()
    )


def test_examples_include_each_declaration_once_except_other_choice_branches(
    spark, data_dir
):
    def iter_paths(element, prefix=""):
        path = prefix + local_name(element.tag)
        yield from (path, *(f"{path}/@{local_name(name)}" for name in element.keys()))
        for child in element:
            yield from iter_paths(child, f"{path}/")

    examples = schema_queries.schema_example_documents(spark, data_dir).collect()
    roots = [(row.schema_id, parse_xml(row.example_xml)) for row in examples]
    generated = [
        (schema_id, path) for schema_id, root in roots for path in iter_paths(root)
    ]
    ref_rows = [
        *schema_model.schema_tables(data_dir),
        *schema_model.schema_value_types(data_dir),
    ]
    declared = {row[:2] for row in ref_rows}
    xsd_by_id = {
        row["schema_id"]: row["content"] for row in table_rows(data_dir, "schema_files")
    }
    assert len(generated) == len(set(generated)) and set(generated) <= declared
    assert all(
        "choice" in xsd_by_id[schema_id] for schema_id, _ in declared - set(generated)
    )
    for schema_id, root in roots:
        namespace = parse_xml(xsd_by_id[schema_id]).get("targetNamespace") or ""
        assert root.tag.rpartition("}")[0][1:] == namespace


def test_example_uses_target_namespace_one_choice_branch_and_enum_value(spark):
    xsd = list_schema("""
        <xs:choice>
          <xs:sequence><xs:element name="A" form="qualified"/><xs:element name="B"/></xs:sequence>
          <xs:element name="C"><xs:complexType><xs:attribute name="d"/></xs:complexType>
          </xs:element>
        </xs:choice>
        <xs:attribute name="kind"><xs:simpleType><xs:restriction base="xs:string">
          <xs:enumeration value="H&amp;E"/>
        </xs:restriction></xs:simpleType></xs:attribute>""")
    namespaced_xsd = xsd.replace("<xs:schema", '<xs:schema targetNamespace="urn:lab"')
    files_df = spark.createDataFrame([(1, namespaced_xsd)], ["schema_id", "content"])
    assert artifacts.example_documents(
        catalog.read_declarations(files_df)
    ).head().example_xml == (
        '<n1:List xmlns:n1="urn:lab">'
        '<Entry kind="H&amp;E"><n1:A>text</n1:A><B>text</B></Entry></n1:List>'
    )


def test_example_document_passes_feed_validation(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "schema_files").filter("feed = 'item'")
    examples_df = artifacts.example_documents(catalog.read_declarations(files_df))
    documents_df = examples_df.selectExpr(
        "schema_id AS file_id", "example_xml AS content"
    )
    [validated_row] = validate_documents(documents_df, ITEM_FEED).collect()
    elements = [
        ITEM_FEED.tables[record.table_no].element for record in validated_row.records
    ]
    assert (validated_row.reason, elements) == (
        None,
        ["Root", "Item", "Tag", "State", "Open"],
    )


def test_import_uses_per_document_schemas(spark, store):
    xsd = list_schema('<xs:attribute name="Id"/>')
    rows = [
        (1, xsd, '<list><wrap><entry ID="a"/></wrap></list>'),
        (2, xsd, "<cut"),
        (3, None, "<a/>"),
    ]
    documents_df = spark.createDataFrame(
        rows, "document_id bigint, xsd string, xml string"
    )

    own_schema.import_with_own_schemas(documents_df, store)

    imported_rows = sorted(map(tuple, store.read(own_schema.ROWS).collect()))
    assert imported_rows == [
        (1, "List", 1, None, {}),
        (1, "List/Entry", 2, 1, {"id": "a"}),
    ]
    assert_same_rows(
        store.read(own_schema.QUARANTINE),
        [
            (2, "unreadable_document", xsd, "<cut"),
            (3, "unreadable_schema", None, "<a/>"),
        ],
    )
