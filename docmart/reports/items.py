"""Reports on the item feed: tags, codes and records dropped by a first-write-wins import."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart import feeds
from docmart.feeds import ITEM, ITEM_FEED
from docmart.functions.dates import display_day
from docmart.operators.lookups import join_lookup
from docmart.operators.picking import get_first_per_key
from docmart.operators.shred import Record, shred
from docmart.scratch import materialize


def tags(documents: DataFrame) -> DataFrame:
    """Extract each tag with its position within its item."""

    def build_columns(tag: Record) -> dict[str, Column]:
        item = tag.parent
        return {
            "item_no": item.number,
            "tag_no": tag.sibling_no,
            "item_id": item.value("id"),
            "tag": tag.value("tag"),
        }

    return shred(documents, ITEM_FEED, [feeds.ITEM_TAG], build_columns)


def build_code_report(documents: DataFrame) -> DataFrame:
    """Combine the codes from all tables with a code column, filling missing columns with null."""

    def build_columns(record: Record) -> dict[str, Column]:
        def get_value_or_null(column: str) -> Column:
            has_column = column in record.table.columns
            return record.value(column) if has_column else F.expr("string(NULL)")

        item = record.ancestor(ITEM)
        return {
            "item_id": item.value("id"),
            "snomedkode": record.value("snomedkode"),
            "cprnr": get_value_or_null("cprnr"),
            "source_table": F.lit(record.table.name),
            "choice_parent_option": get_value_or_null("choiceparentoption"),
            "dato": item.value("dato"),
        }

    code_tables = [
        table.name for table in ITEM_FEED.tables if "snomedkode" in table.columns
    ]
    rows = shred(documents, ITEM_FEED, code_tables, build_columns)
    return rows.withColumn("dato", display_day("dato", "date"))


def find_key_conflicts(documents: DataFrame) -> DataFrame:
    """Find items dropped as duplicates whose values differ from the first item with the same ID."""

    def build_columns(item: Record) -> dict[str, Column]:
        return {
            "item_no": item.number,
            "item_id": item.value("id"),
            "texts": item.stored_texts,
        }

    items = materialize(shred(documents, ITEM_FEED, [ITEM], build_columns))
    first_items = get_first_per_key(
        items, ["item_id"], ["file_id", "item_no"], F.expr("count(*) AS sent")
    )
    retained_items = first_items.filter("sent > 1").selectExpr(
        "item_id", "file_id AS winner_file_id", "texts AS kept"
    )
    changed_columns_sql = ", ".join(
        f"if(texts[{index}] <=> kept[{index}], NULL, '{column}')"
        for index, column in enumerate(ITEM_FEED[ITEM].columns)
    )
    return (
        join_lookup(items, retained_items, ["item_id"], "inner")
        .filter("texts <> kept")
        .selectExpr(
            "file_id",
            "item_no",
            "item_id",
            "winner_file_id",
            f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
        )
    )
