"""Pure Python reference model for resolving multi-file schemas and importing their documents."""

import io
import posixpath
from functools import cache
from itertools import count
from typing import NamedTuple
from xml.etree import ElementTree

from tests.support.export_model import name_of, try_parse_xml
from tests.support.results import table_rows

XS = "http://www.w3.org/2001/XMLSchema"


class SchemaRejectedError(Exception):
    pass


class Node(NamedTuple):
    """An element or attribute. Attribute names start with @; ``built_in`` is None if complex."""

    name: str
    built_in: str | None
    is_table: bool
    is_required: bool
    declared_in: str
    members: list


def resolve_schema_sets(data_dir):
    def flatten(node, parent_path):
        path = f"{parent_path}/{node.name}".lstrip("/")
        if node.built_in:
            table_path = path if node.is_table else parent_path
            yield path, "usable", table_path, node.built_in, node.is_required, node.declared_in
        for member in node.members:
            yield from flatten(member, path)

    for xsd_id, roots in _load_schema_sets(data_dir).items():
        if isinstance(roots, str):
            yield xsd_id, "", roots, None, None, None, None
        else:
            yield from (
                (xsd_id, *field) for root in roots for field in flatten(root, "")
            )


def import_by_schema_set(data_dir):
    for row in table_rows(data_dir, "feed_files"):
        roots = _load_schema_sets(data_dir).get(row["xsd_id"], "")
        document = try_parse_xml(row["content"])
        if isinstance(roots, str) or document is None:
            rows, status = [], "no_schema" if isinstance(roots, str) else "malformed"
        else:
            rows, status = (
                list(_extract_rows(document, roots, count(1), (None, "", []))),
                "no_rows",
            )
        yield from (
            (row["file_id"], *record)
            for record in rows or [(0, status, None, None, None)]
        )


def _extract_rows(element, roots, row_numbers, context):
    def find_node(nodes, name):
        return next((node for node in nodes if node.name.lower() == name), None)

    parent_no, path, tables = context
    node = find_node(tables, name_of(element.tag))
    if node is None:
        node, parent_no, path = find_node(roots, name_of(element.tag)), None, ""
    remaining_children = list(element)
    if node:
        path = f"{path}/{node.name}".lstrip("/")
        values = {}
        columns = [member for member in node.members if not member.is_table]
        for key, text in element.items():
            if attribute := find_node(columns, "@" + name_of(key)):
                values[attribute.name] = text
        for child in element:
            if not len(child) and (leaf := find_node(columns, name_of(child.tag))):
                remaining_children.remove(child)
                values |= {leaf.name: child.text} if (child.text or "").strip() else {}
        if node.built_in and (element.text or "").strip():
            values[node.name] = element.text
        context = (
            next(row_numbers),
            path,
            [member for member in node.members if member.is_table],
        )
        serialized_values = "; ".join(sorted(map("=".join, values.items())))
        yield context[0], "imported", parent_no, path, serialized_values
    for child in remaining_children:
        yield from _extract_rows(child, roots, row_numbers, context)


@cache
def _load_schema_sets(data_dir):
    """Map each main file's ID to its schema set's global elements or rejection reason."""
    rows = table_rows(data_dir, "schema_set_files")
    schema_sets = {}
    files_by_path = {(row["feed"], row["file_path"]): row for row in reversed(rows)}
    for main_file in (row for row in rows if row["is_main"]):
        try:
            schema_sets[main_file["xsd_id"]] = _SchemaSetResolver(
                main_file, files_by_path
            ).roots()
        except SchemaRejectedError as error:
            schema_sets[main_file["xsd_id"]] = str(error)
    return schema_sets


class _SchemaSetResolver:
    """Resolve each type, base and ref to (kind, namespace, name) and record each node's file."""

    def __init__(self, main_file, files_by_path):
        self.components = {}
        self.references = set()
        self.lacks_a_file = False
        self._read(main_file, "", files_by_path, set())
        if self.lacks_a_file:
            raise SchemaRejectedError("missing_file")
        if any(
            key not in self.components and key[:2] != ("type", XS)
            for key in self.references
        ):
            raise SchemaRejectedError("unresolved")

    def roots(self):
        for (kind, _, _), definition in self.components.items():
            if kind == "type":
                list(self._members(definition, [definition]))
        elements = (
            node for key, node in self.components.items() if key[0] == "element"
        )
        return [
            self._node(element, False, [])._replace(is_table=True)
            for element in elements
        ]

    def _read(self, row, inherited_namespace, files_by_path, seen):
        if row is None or row["xsd_id"] in seen:
            self.lacks_a_file |= row is None
            return
        seen.add(row["xsd_id"])
        if (root := try_parse_xml(row["content"])) is None:
            raise SchemaRejectedError("unreadable")
        events = ElementTree.iterparse(io.StringIO(row["content"]), ["start-ns"])
        namespace_map = dict(binding for _, binding in events)
        namespace = root.get("targetNamespace", inherited_namespace)
        namespace_map.setdefault(
            "", "" if root.get("targetNamespace") else inherited_namespace
        )
        for node in root.iter():
            node.set("file", row["file_path"])
            for key in {"type", "base", "ref"} & set(node.keys()):
                prefix, _, name = node.get(key).rpartition(":")
                kind = name_of(node.tag) if key == "ref" else "type"
                node.set(key, (kind, namespace_map.get(prefix), name))
                self.references.add(node.get(key))
        for node in root:
            kind = name_of(node.tag)
            if kind in ("include", "import"):
                path = posixpath.join(
                    row["file_path"], "..", node.get("schemaLocation")
                )
                target = files_by_path.get((row["feed"], posixpath.normpath(path)))
                self._read(target, namespace * (kind == "include"), files_by_path, seen)
            else:
                kind = "type" if "type" in kind else kind
                self.components[kind, namespace, node.get("name")] = node

    def _node(self, source, in_choice, ancestor_types):
        declaration = self.components.get(source.get("ref"), source)
        definition = self.components.get(
            declaration.get("type"), declaration.find("{*}complexType")
        )
        built_in = None
        members = []
        is_attribute = name_of(source.tag) == "attribute"
        if definition is None or name_of(definition.tag) == "simpletype":
            built_in = self._built_in(declaration)
        elif definition.find("{*}simpleContent") is not None:
            built_in = "string"
        elif definition in ancestor_types:
            raise SchemaRejectedError("recursive")
        else:
            members = list(self._members(definition, [*ancestor_types, definition]))
        is_table = built_in is None or source.get("maxOccurs", "1") not in ("0", "1")
        is_optional = (
            source.get("use") != "required"
            if is_attribute
            else source.get("minOccurs") == "0"
        )
        name = "@" * is_attribute + declaration.get("name")
        is_required = not (is_optional or in_choice)
        return Node(
            name, built_in, is_table, is_required, declaration.get("file"), members
        )

    def _members(self, parent, ancestor_types):
        for node in parent:
            if name_of(node.tag) in ("element", "attribute"):
                yield self._node(node, name_of(parent.tag) == "choice", ancestor_types)
            else:
                referenced = self.components.get(
                    node.get("ref") or node.get("base"), []
                )
                yield from self._members(referenced, ancestor_types)
                yield from self._members(node, ancestor_types)

    def _built_in(self, node):
        bases = (element.get("type") or element.get("base") for element in node.iter())
        base = next(filter(None, bases), ("type", XS, "string"))
        return base[2] if base[1] == XS else self._built_in(self.components[base])
