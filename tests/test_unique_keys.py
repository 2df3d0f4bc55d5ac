"""Check deduplication on multiple unique keys against a row-by-row insert reference."""

import random

import pytest

from docmart.operators import unique_keys
from docmart.plans.importer import Importer
from docmart.schemas.to_layout import layout_from_xsd
from tests.support.results import as_files, assert_same_rows
from tests.support.samples import list_schema, schema

TWO_KEYS_SCHEMA = schema("""
    <xs:element name="Card">
      <xs:complexType>
        <xs:sequence><xs:element name="Note" type="xs:int" maxOccurs="9"/></xs:sequence>
        <xs:attribute name="a" type="xs:ID"/><xs:attribute name="b" type="xs:int"/>
      </xs:complexType>
      <xs:unique name="by_b"><xs:selector xpath="."/><xs:field xpath="@b"/></xs:unique>
    </xs:element>""")


@pytest.mark.parametrize("at_a_time", [1000, 5])
def test_first_matching_key_takes_precedence_and_duplicates_reserve_no_keys(
    spark, store, monkeypatch, at_a_time
):
    monkeypatch.setattr(unique_keys, "_RECORDS_AT_A_TIME", at_a_time)
    rng = random.Random(3)
    cards = [
        (f"a{rng.randrange(12)}", rng.randrange(12), rng.randrange(3))
        for _ in range(40)
    ]
    inserted, expected_notes = [], set()
    for a, b, note in cards:
        matches = [row for row in inserted if row[0] == a] + [
            row for row in inserted if row[1] == b
        ]
        if not matches:
            inserted.append((a, b))
        expected_notes.add((*(matches or [(a, b)])[0], note))

    documents = [
        f'<Card a="{a}" b="{b}"><Note>{note}</Note></Card>' for a, b, note in cards
    ]
    importer = Importer(store, layout_from_xsd(spark, TWO_KEYS_SCHEMA))
    importer.import_files(as_files(spark, *documents[:12], "<cut"))
    importer.import_files(as_files(spark, *documents[12:], first_id=100))

    mart = importer.mart()
    assert_same_rows(mart["Card"].select("a", "b"), inserted)
    join_sql = "SELECT a, b, note FROM `CardNote` n LEFT JOIN `Card` c ON c.row_id = n.parent_id"
    assert_same_rows(mart.sql(join_sql), expected_notes)


def test_rows_with_null_unique_key_are_deduplicated_by_value(spark, store):
    xsd = list_schema(
        '<xs:attribute name="id" type="xs:ID"/><xs:attribute name="note"/>'
    )
    entries = ['note="a"', 'note="b"', 'note="a"', 'id="1" note="c"', 'id="1" note="d"']
    document = "<List>" + "".join(f"<Entry {entry}/>" for entry in entries) + "</List>"
    Importer(store, layout_from_xsd(spark, xsd)).import_files(as_files(spark, document))
    stored_df = store.read("ListEntry").select("id", "note")
    assert_same_rows(stored_df, [(None, "a"), (None, "b"), ("1", "c")])
