"""Pure Python reference model of the schema queries. Public functions are named after queries."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.support.export_model import name_of, try_parse_xml
from tests.support.results import table_rows

_SQL_TYPES = {
    "int": "BIGINT",
    "long": "BIGINT",
    "integer": "BIGINT",
    "positiveInteger": "BIGINT",
    "nonNegativeInteger": "BIGINT",
    "short": "SMALLINT",
    "byte": "TINYINT",
    "unsignedByte": "TINYINT",
    "unsignedInt": "INT",
    "unsignedShort": "INT",
    "boolean": "BIT",
    "float": "REAL",
    "double": "FLOAT",
    "date": "DATE",
    "dateTime": "DATETIME2",
    "time": "TIME",
}
_NON_TEXT_TYPES = {*_SQL_TYPES, "decimal"}


class Node:
    """An XSD element or attribute declaration and its descendants."""

    def __init__(self, schema, source, parent=None, in_choice=False):
        self.source = source
        self.parent = parent
        self.in_choice = in_choice
        self.name = source.get("name")
        self.is_attribute = source.tag.endswith("attribute")
        self.path = (
            (parent.path + "/" if parent else "") + "@" * self.is_attribute + self.name
        )
        self.optional = (
            source.get("minOccurs") == "0"
            or self.is_attribute
            and (source.get("use") != "required")
        )
        self.attributes = []
        self.children = []
        self.has_choice = False
        self.built_in, self.facets = None, {}
        definition = _find_type_definition(schema, source, "type")
        if definition is not None and definition.tag.endswith("complexType"):
            self.has_choice = definition.find("{*}choice") is not None
            self.attributes = [
                Node(schema, a, self) for a in definition.findall("{*}attribute")
            ]
            elements = definition.findall("*/{*}element")
            self.children = [
                Node(schema, child, self, self.has_choice) for child in elements
            ]
        else:
            self._read_simple_type(schema, definition)
        is_repeated = (
            source.get("maxOccurs") == "unbounded"
            or int(source.get("maxOccurs", 1)) > 1
        )
        self.is_table = parent is None or is_repeated or self.built_in is None

    def _read_simple_type(self, schema, definition):
        qname = self.source.get("type")
        if definition is not None:
            facets = definition.find("{*}restriction")
            self.facets = {
                facet.tag.split("}")[1]: facet.get("value") for facet in facets
            }
        while definition is not None:
            restriction = definition.find("{*}restriction")
            qname = restriction.get("base")
            definition = _find_type_definition(schema, restriction, "base")
        self.built_in = qname.split(":")[-1]

    def walk(self):
        yield self
        for node in self.attributes + self.children:
            yield from node.walk()

    @property
    def leaves(self):
        return [child for child in self.children if not child.is_table]

    @property
    def columns(self):
        return [self] if self.built_in else self.attributes + self.leaves

    @property
    def table_name(self):
        return _to_pascal_case(
            (self.parent.table_name + "_" if self.parent else "") + self.name
        )


def _find_type_definition(schema, node, attribute):
    qname = node.get(attribute)
    if qname is None:
        return next(child for child in node if child.tag.endswith("Type"))
    if qname.startswith(("xs:", "xsd:")):
        return None
    return next(
        t
        for t in schema
        if t.tag.endswith("Type") and t.get("name") == qname.split(":")[-1]
    )


def _to_pascal_case(name):
    joined = "".join(
        word[0].upper() + word[1:] for word in re.findall(r"[^\W_]+", name)
    )
    return "N" * joined[:1].isdigit() + joined or "Id"


def _normalize_name(name):
    return "".join(filter(str.isalnum, name)).lower()


def _column_key(name):
    return "n" * _normalize_name(name)[:1].isdigit() + _normalize_name(name) or "id"


@cache
def _schemas(data_dir):
    """Return (input row, root element, nodes) for each schema that can be parsed."""
    parsed = [
        (row, try_parse_xml(row["content"]))
        for row in table_rows(data_dir, "schema_files")
    ]
    return [
        (
            row,
            root,
            [n for elem in root.findall("{*}element") for n in Node(root, elem).walk()],
        )
        for row, root in parsed
        if root is not None
    ]


def _tables(data_dir):
    return [
        (r["schema_id"], n)
        for r, _, nodes in _schemas(data_dir)
        for n in nodes
        if n.is_table
    ]


def _values(data_dir):
    return [
        (r["schema_id"], n)
        for r, _, nodes in _schemas(data_dir)
        for n in nodes
        if n.built_in
    ]


def schema_summary(data_dir):
    for row in table_rows(data_dir, "schema_files"):
        root = try_parse_xml(row["content"])
        if root is None:
            yield row["schema_id"], "unreadable", "", None, None
            continue
        for node in root:
            kind = node.tag.split("}")[1]
            qname = node[0].get("base") if kind == "simpleType" else node.get("type")
            type_name = qname and qname.split(":")[-1]
            yield row["schema_id"], kind, node.get("name"), root.get(
                "targetNamespace"
            ), type_name


def schema_tables(data_dir):
    for schema_id, table in _tables(data_dir):
        name = table.table_name
        parent_name = table.parent and table.parent.table_name
        yield schema_id, table.path, name, name + "Id", parent_name, parent_name and parent_name + "Id"


def schema_columns(data_dir):
    for schema_id, table in _tables(data_dir):
        declarations_by_key = defaultdict(list)
        for name in ["choiceparentoption"] * table.in_choice + [
            "choiceoption"
        ] * table.has_choice:
            declarations_by_key[name].append(("string", True))
        for node in table.columns:
            nullable = node.optional or node.in_choice and node is not table
            declarations_by_key[_column_key(node.name)].append(
                (node.built_in, nullable)
            )
        for key, declarations in declarations_by_key.items():
            types, nullable = zip(*declarations)
            built_in = (
                "string"
                if len(types) > 1 and set(types) - _NON_TEXT_TYPES
                else types[0]
            )
            yield schema_id, table.path, key, len(declarations), all(nullable), built_in


def schema_value_types(data_dir):
    for schema_id, node in _values(data_dir):
        sizes = {
            k: int(v) for k, v in node.facets.items() if k.endswith(("ength", "Digits"))
        }
        if node.built_in == "decimal":
            precision = min(
                sizes.get("totalDigits", sizes.get("fractionDigits", 0) + 10), 38
            )
            scale = min(sizes.get("fractionDigits", 0), precision)
            sql_type = f"DECIMAL({precision},{scale})" if sizes else "DECIMAL(18,6)"
        else:
            default_length = {"duration": 64, "anyURI": 512}.get(node.built_in, 255)
            length = sizes.get("maxLength", sizes.get("length", default_length))
            sql_type = _SQL_TYPES.get(
                node.built_in, f"NVARCHAR({'MAX' if length > 4000 else length})"
            )
        yield schema_id, node.path, sql_type


def schema_check_rules(data_dir):
    for schema_id, node in _values(data_dir):
        for facet, facet_value in node.facets.items():
            if node.built_in in _NON_TEXT_TYPES:
                needs_check = facet.endswith("clusive")
            elif "length" in node.facets:
                needs_check = facet == "length"
            else:
                needs_check = (
                    facet == "minLength"
                    or facet == "maxLength"
                    and int(facet_value) > 4000
                )
            if needs_check:
                yield schema_id, node.path, facet, facet_value


def schema_unique_constraints(data_dir):
    for schema_id, table in _tables(data_dir):
        keys = {
            _column_key(node.name) for node in table.columns if node.built_in == "ID"
        }
        columns = {_column_key(node.name) for node in table.columns}
        for constraint in table.source if table.parent is None else []:
            fields = [
                re.split("[/:]", f.get("xpath"))[-1]
                for f in constraint.findall("{*}field")
            ]
            keys.add(
                ",".join(
                    _column_key(name) for name in fields if _column_key(name) in columns
                )
            )
        yield from ((schema_id, table.path, key) for key in keys if key)


def schema_namespace_names(data_dir):
    roots_by_name = defaultdict(list)
    for row, root, _ in _schemas(data_dir):
        for name in (element.get("name") for element in root.findall("{*}element")):
            declaration = row["schema_id"], name, root.get("targetNamespace", "")
            roots_by_name[row["feed"], row["feed_version"], name.lower()].append(
                declaration
            )
    for group in roots_by_name.values():
        has_collision = len({namespace.lower() for _, _, namespace in group}) > 1
        for schema_id, name, namespace in group:
            prefix = (
                _to_pascal_case(re.findall("[^/#:.]+", namespace)[-1])
                if namespace.strip()
                else "Ns"
            )
            yield schema_id, name, has_collision, prefix * has_collision + _to_pascal_case(
                name
            )


def schema_version_drift(data_dir):
    versions_by_file = defaultdict(list)
    for row, _, nodes in _schemas(data_dir):
        fields = {
            node.path: (node.built_in, node.optional) for node in nodes if node.built_in
        }
        versions_by_file[row["feed"], row["file_name"]].append(
            (row["feed_version"], row["schema_id"], fields)
        )
    for versions in versions_by_file.values():
        for (_, old_id, old), (_, new_id, new) in pairwise(sorted(versions)):
            for path in {path for path, _ in old.items() ^ new.items()}:
                (old_type, _), (new_type, optional) = (
                    v.get(path, (None, None)) for v in (old, new)
                )
                changes = {
                    "added": old_type is None,
                    "removed": new_type is None,
                    "retyped": old_type != new_type,
                    "now_optional": optional,
                    "now_required": True,
                }
                yield new_id, path, old_id, next(
                    k for k in changes if changes[k]
                ), old_type, new_type


def schema_dependency_levels(data_dir):
    def get_level(key, parents):
        return max(
            (min(get_level(p, parents) + 1, 100) for p in parents[key] - {key}),
            default=0,
        )

    for row, _, nodes in _schemas(data_dir):
        parents = defaultdict(set)
        for table in (node for node in nodes if node.is_table):
            parents[_normalize_name(table.path)].add(
                _normalize_name((table.parent or table).path)
            )
        ordered = sorted((-get_level(key, parents), key) for key in parents)
        for rank, (negated_level, key) in enumerate(ordered, start=1):
            yield row["schema_id"], key, -negated_level, rank


def import_by_own_schema(data_dir):
    def extract_rows(element, parent_table, roots):
        candidates = roots + [
            child
            for child in (parent_table.children if parent_table else [])
            if child.is_table
        ]
        table = next(
            (t for t in candidates if t.name.lower() == name_of(element.tag)), None
        )
        if table:
            non_blank = {
                name_of(c.tag) for c in element if not len(c) and (c.text or "").strip()
            }
            names = set(map(name_of, element.keys())) & {
                a.name.lower() for a in table.attributes
            }
            names |= non_blank & {leaf.name.lower() for leaf in table.leaves}
            yield table.path, len(names) + bool(
                table.built_in and (element.text or "").strip()
            )
        for child in element:
            yield from extract_rows(child, table or parent_table, roots)

    for row, _, nodes in _schemas(data_dir):
        document, row_counts, value_counts = (
            try_parse_xml(row["example_xml"]),
            Counter(),
            Counter(),
        )
        if document is not None:
            for path, count in extract_rows(
                document, None, [n for n in nodes if n.parent is None]
            ):
                row_counts[path] += 1
                value_counts[path] += count
        yield from (
            (row["schema_id"], path, row_counts[path], value_counts[path])
            for path in row_counts
        )
