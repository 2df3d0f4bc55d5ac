"""End-to-end CLI tests, from a schema and an input folder to query results."""

from decimal import Decimal

import pytest

from docmart.cli import main
from docmart.schemas.corpus import SUMMARY_JSON, SUMMARY_TEXT
from docmart.sources.store import Store
from tests.support.results import assert_same_rows
from tests.support.samples import list_schema

PRICE_LIST = list_schema("""
    <xs:sequence><xs:element name="Order" type="xs:decimal"/></xs:sequence>
    <xs:attribute name="id" type="xs:ID" use="required"/>""")


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("docmart.cli.open_session", lambda: spark)


def test_import_with_xsd_then_query_view(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "prices.xsd").write_text(PRICE_LIST)
    entries = '<Entry id="i1"><Order>1.23</Order></Entry><Entry id="i2"><Order>2</Order></Entry>'
    for name in ("first.xml", "same again.xml"):
        (tmp_path / "in" / name).write_text(f"<List>{entries}</List>")
    (tmp_path / "site").write_text(
        f"--schema={tmp_path}/prices.xsd\n--out={tmp_path}/out\n"
    )

    main(
        ["import", f"@{tmp_path}/site", f"--inbox={tmp_path}/in", "--settle-seconds=0"]
    )
    assert "LISTENTRY -> 2" in capsys.readouterr().out

    statement = "SELECT id, `order` FROM vw_ListEntry"
    main(["sql", f"@{tmp_path}/site", statement, f"--save={tmp_path}/answer"])
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert_same_rows(result_df, [("i1", Decimal("1.23")), ("i2", Decimal(2))])


def test_model_command_summarizes_schema_folder(spark, tmp_path):
    (tmp_path / "xsd").mkdir()
    (tmp_path / "xsd" / "prices.XSD").write_text(PRICE_LIST)
    (tmp_path / "xsd" / "cut.xsd").write_text(PRICE_LIST[:50])

    main(["model", f"--schemas={tmp_path}/xsd", f"--out={tmp_path}/out"])

    store = Store(spark, f"{tmp_path}/out")
    summary_df = store.read(SUMMARY_JSON).select("file_name", "readable")
    assert_same_rows(summary_df, [("prices.XSD", True), ("cut.xsd", False)])
    assert {"Elements: 1", "  List"} <= {
        row.value for row in store.read(SUMMARY_TEXT).collect()
    }
    expected_xml = '<List><Entry id="text"><Order>1</Order></Entry></List>'
    assert store.read("example_documents").head().example_xml == expected_xml


def test_named_queries_are_listed_and_run(sample_dir, capsys):
    main(["queries"])
    main(["query", "validate_deployment", "--data", sample_dir])
    stdout = capsys.readouterr().out
    assert (
        "code_report: Every diagnosis code" in stdout
        and "DateNormalizationIssues" in stdout
    )


def test_missing_schema_is_reported_without_traceback(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["clear", f"--schema={tmp_path}/none.xsd", f"--out={tmp_path}"])
    assert "none.xsd does not exist" in capsys.readouterr().err
