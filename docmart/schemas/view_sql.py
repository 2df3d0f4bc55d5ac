"""Generate Spark SQL for the standard views over a layout's tables.

The same SQL is run by the reports and written out with a generated model.
"""

from docmart.functions.dates import format_date_sql, parse_date_sql
from docmart.layout import Field, Layout, Table

# Columns are identified by name: dates by suffix, the code and person columns by exact match.
DATE_SUFFIX = "dato"
CODE_COLUMN = "snomedkode"
PERSON_COLUMN = "cprnr"
CODE_VIEW = "vw_Snomed"

_NULL_STRING = "CAST(NULL AS string)"


def standard_views(layout: Layout) -> dict[str, str]:
    """Return the query for each view that applies to the layout, keyed by view name."""
    views = {}
    for table in layout.tables:
        views[f"vw_{table.name}"] = table_view(table)
        if date_string_columns(table):
            views[f"vw_{table.name}_DateNormalizationIssues"] = date_issues_view(table)
        if layout.children(table.name):
            views[f"vw_{table.name}_WithCounts"] = with_counts_view(layout, table)
    if any(CODE_COLUMN in table.columns for table in layout.tables):
        views[CODE_VIEW] = code_view(layout)
    return views


def date_string_columns(table: Table) -> list[str]:
    """Return the names of the date columns stored as strings."""
    return [
        field.name
        for field in _date_fields(table)
        if field.domain.data_type == "string"
    ]


def table_view(table: Table) -> str:
    """Build a query for all columns, plus a parsed date and a validity flag per date string.

    The flag is null when the date string is null.
    """
    columns = ["*"]
    for name in date_string_columns(table):
        columns.append(f"{parse_date_sql(f'`{name}`')} AS `{name}_date`")
        columns.append(
            f"nvl2(`{name}`, `{name}_date` IS NOT NULL, NULL) AS `{name}_date_valid`"
        )
    return f"SELECT {', '.join(columns)} FROM `{table.name}`"


def date_issues_view(table: Table) -> str:
    """Build a query for the id and all date strings of rows with a non-null, unparseable date."""
    names = [f"`{name}`" for name in date_string_columns(table)]
    issues = " OR ".join(
        f"{name} IS NOT NULL AND {parse_date_sql(name)} IS NULL" for name in names
    )
    return f"SELECT row_id, {', '.join(names)} FROM `{table.name}` WHERE {issues}"


def with_counts_view(layout: Layout, table: Table) -> str:
    """Build a query that adds a row count per child table to every parent row.

    All children are counted in one aggregation first, so a skewed parent key joins as one row.
    """
    children = layout.children(table.name)
    names = [
        f"`{child.name.removeprefix(table.name).lower()}_count`" for child in children
    ]
    children_sql = " UNION ALL ".join(
        f"SELECT parent_id, {i} AS child FROM `{child.name}`"
        for i, child in enumerate(children)
    )
    counts = ", ".join(
        f"count_if(child = {i}) AS {name}" for i, name in enumerate(names)
    )
    coalesced_counts = ", ".join(f"coalesce({name}, 0) AS {name}" for name in names)
    return (
        f"SELECT parent.*, {coalesced_counts} FROM `{table.name}` parent LEFT JOIN "
        f"(SELECT parent_id, {counts} FROM ({children_sql}) GROUP BY parent_id) counted "
        "ON counted.parent_id = parent.row_id"
    )


def code_view(layout: Layout) -> str:
    """Build a query for the codes in all tables, with their person and header ids and dates.

    A code's header is its topmost non-anchor ancestor; in an export, this is the requisition.
    """
    lineages = [
        [ancestor for ancestor in layout.lineage(table.name) if not ancestor.is_anchor]
        for table in layout.tables
        if CODE_COLUMN in table.columns
    ]
    date_cols = list(
        dict.fromkeys(f.name for tables in lineages for f in _date_fields(tables[0]))
    )
    return " UNION ALL ".join(
        _build_code_query(tables, date_cols) for tables in lineages
    )


def _build_code_query(lineage: list[Table], date_cols: list[str]) -> str:
    """Build the code view's query for the last table in ``lineage``; ``t0`` aliases the header."""
    leaf_level = len(lineage) - 1

    def resolve_column(column: str, *levels: int) -> str:
        matching_levels = [
            level for level in levels if column in lineage[level].columns
        ]
        return (
            f"string(t{matching_levels[0]}.{column})"
            if matching_levels
            else _NULL_STRING
        )

    date_types = {
        field.name: field.domain.data_type for field in _date_fields(lineage[0])
    }
    date_exprs = [
        f"{format_date_sql(f'`{n}`', t)} AS `{n}_shown`" for n, t in date_types.items()
    ]
    columns = {
        "row_id": f"t{leaf_level}.row_id",
        CODE_COLUMN: resolve_column(CODE_COLUMN, leaf_level),
        PERSON_COLUMN: resolve_column(PERSON_COLUMN, *range(leaf_level, -1, -1)),
        "dset_id": "t0.parent_id",
        "rekv_id": "t0.row_id",
        "rekv_stamansv": resolve_column("stamansv", 0),
        "rekv_nr": f"left({resolve_column('rekvnr', 0)}, 64)",
        "source_table": f"'{lineage[leaf_level].name}'",
        "choice_parent_option": resolve_column("choiceparentoption", leaf_level),
        "choice_option": resolve_column("choiceoption", leaf_level),
        **{
            n: f"t0.`{n}_shown`" if n in date_types else _NULL_STRING for n in date_cols
        },
    }
    # Join from the header down, so the leaf table, which is the largest, is shuffled only once.
    source = f"(SELECT {', '.join(['*', *date_exprs])} FROM `{lineage[0].name}`) t0"
    for level, table in enumerate(lineage[1:], start=1):
        join_condition = f"t{level}.parent_id = t{level - 1}.row_id"
        source = f"`{table.name}` t{level} LEFT JOIN ({source}) ON {join_condition}"
    select_list = ", ".join(
        f"{expression} AS `{name}`" for name, expression in columns.items()
    )
    return f"SELECT {select_list} FROM {source}"


def _date_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.name.endswith(DATE_SUFFIX)]
