"""Read the declarations of an XML schema and resolve its named types.

This module only reports what a schema declares. Tables, columns, types and keys are derived from
the declarations by Spark in ``docmart.schemas``.
"""

from collections.abc import Iterator
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple
from xml.etree.ElementTree import Element

from docmart.sources.xml_records import local_name
from docmart.sources.xsd_files import (
    MISSING_FILE,
    RECURSIVE,
    TYPES,
    UNRESOLVED,
    XSD_NAMESPACE,
    SchemaError,
    SchemaSet,
    children,
)

GLOBALS_TYPE = "array<struct<kind: string, declared_name: string, type_name: string>>"
DECLARATIONS_TYPE = (
    "array<struct<position: array<int>, names: array<string>, is_attribute: boolean, "
    "is_table: boolean, repeats: boolean, optional: boolean, in_choice: boolean, "
    "has_choice: boolean, is_alternative: boolean, built_in: string, facets: map<string, string>, "
    "keys: array<array<string>>, namespace: string, declared_in: string>>"
)

_CONTENT_MODEL_TAGS = (
    "element",
    "attribute",
    "sequence",
    "choice",
    "all",
    "group",
    "attributeGroup",
    "complexContent",
    "extension",
    "restriction",
)


class Declaration(NamedTuple):
    """An element or attribute at a specific path under a global element.

    ``position`` sorts in document order, with negative indexes for attributes and positive ones for
    elements. ``is_alternative`` is set inside any choice branch but the first. ``built_in`` is None
    for a complex element. ``keys`` holds the field paths of each unique key. ``namespace`` is the
    namespace that qualifies the name in an instance document, if any.
    """

    position: tuple[int, ...]
    names: tuple[str, ...]
    is_attribute: bool
    is_table: bool
    repeats: bool
    optional: bool
    in_choice: bool
    has_choice: bool
    is_alternative: bool
    built_in: str | None
    facets: dict[str, str]
    keys: list[list[str]]
    namespace: str | None
    declared_in: str


class _TypeMember(NamedTuple):
    """A member of a complex type, with flags describing its enclosing choices."""

    node: Element
    in_choice: bool = False
    is_alternative: bool = False


class SchemaReader(SchemaSet):
    """Reader for a single- or multi-file schema. Raises ``SchemaError`` if a file is unreadable."""

    @property
    def target_namespace(self) -> str | None:
        return self.files[0].root.get("targetNamespace")

    def globals(self) -> Iterator[tuple[str, str, str | None]]:
        """Yield (kind, name, type or base) for each global element and type in the main file."""
        components = {
            (local_name(node.tag), node.get("name")): node
            for node in self.files[0].root
        }
        for (kind, name), node in components.items():
            if name is not None and kind in ("element", *TYPES):
                restriction = _first_child(node, "restriction")
                type_name = (
                    node.get("type") if restriction is None else restriction.get("base")
                )
                yield kind, name, type_name and _strip_prefix(type_name)

    def usable_declarations(self) -> list[Declaration]:
        """Return the declarations, or raise ``SchemaError`` if an import could lose data."""
        if self.missing_paths:
            raise SchemaError(MISSING_FILE, self.missing_paths[0])
        if unresolved_ref := next(self.unresolved(), None):
            raise SchemaError(UNRESOLVED, unresolved_ref)
        dependencies = {
            type_def: [
                self._type_of(self._declared(m.node))
                for m in self._members(_TypeMember(type_def))
            ]
            for file in self.files
            for type_def in file.root.iter(f"{{{XSD_NAMESPACE}}}complexType")
        }
        try:
            TopologicalSorter(dependencies).prepare()
        except CycleError as error:
            raise _recursion_error(error.args[1]) from None
        return list(self.declarations())

    def declarations(self) -> Iterator[Declaration]:
        """Yield every declaration reachable from the global elements, parents before children.

        This also works on a file without its dependencies: unresolved types are treated as
        built-in. A recursive element would expand forever, so it raises ``SchemaError``.
        """
        stack = _to_stack_entries(
            [_TypeMember(node) for node in self.global_elements()], (), (), ()
        )
        while stack:
            member, position, ancestor_names, ancestor_types = stack.pop()
            node = self._declared(member.node)
            definition = self._type_of(node)
            if definition in ancestor_types:
                raise _recursion_error([definition])
            if node.get("name") is None:
                continue
            names = (*ancestor_names, node.get("name"))
            members = []
            built_in = None
            facets = {}
            if _is_complex(definition):
                members = list(
                    self._members(_TypeMember(definition, False, member.is_alternative))
                )
                stack += _to_stack_entries(
                    members, position, names, (*ancestor_types, definition)
                )
            else:
                built_in, facets = self._value_type(node)
            repeats = _occurs(member.node, "maxOccurs") not in ("0", "1")
            yield Declaration(
                position=position,
                names=names,
                is_attribute=local_name(node.tag) == "attribute",
                is_table=built_in is None or repeats or not ancestor_names,
                repeats=repeats,
                optional=_is_optional(member.node),
                in_choice=member.in_choice,
                has_choice=built_in is None and _has_choice(definition, members),
                is_alternative=member.is_alternative,
                built_in=built_in,
                facets=facets,
                keys=[_field_paths(key) for key in children(node, "unique", "key")],
                namespace=self._namespace_of(node),
                declared_in=self.file_of(node).path,
            )

    def _members(self, parent: _TypeMember, seen: tuple = ()) -> Iterator[_TypeMember]:
        """Yield a complex type's elements and attributes, expanding groups and base types."""
        is_choice = local_name(parent.node.tag) == "choice"
        for i, child in enumerate(children(parent.node, *_CONTENT_MODEL_TAGS)):
            kind = local_name(child.tag)
            is_later_branch = is_choice and i > 0
            member = _TypeMember(
                child,
                parent.in_choice or is_choice,
                parent.is_alternative or is_later_branch,
            )
            if kind in ("element", "attribute"):
                yield member
                continue
            referenced = (
                self._type_of(child) if kind == "extension" else self._declared(child)
            )
            if referenced not in (None, child, *seen):
                yield from self._members(
                    member._replace(node=referenced), (*seen, referenced)
                )
            yield from self._members(member, seen)

    def _value_type(
        self, node: Element, seen: tuple = ()
    ) -> tuple[str, dict[str, str]]:
        """Return a value's underlying built-in type and the facets of its own restriction.

        Only one enumeration value is reported. Unlike other facets, it is inherited.
        """
        definition = self._type_of(node)
        if definition is None or definition in seen:
            return _strip_prefix(node.get("type") or node.get("base") or "string"), {}
        restriction = _first_child(definition, "restriction")
        if restriction is None:
            return "string", {}
        built_in, base_facets = self._value_type(restriction, (*seen, definition))
        facets = {
            name: value for name, value in base_facets.items() if name == "enumeration"
        }
        facet_nodes = (facet for facet in restriction if "value" in facet.attrib)
        return built_in, facets | {
            local_name(facet.tag): facet.get("value") for facet in facet_nodes
        }

    def _declared(self, node: Element) -> Element:
        """Resolve a node's ``ref`` to its declaration, falling back to the node itself."""
        target = (
            self.find(node, "ref", local_name(node.tag)) if node.get("ref") else None
        )
        return node if target is None else target

    def _type_of(self, node: Element) -> Element | None:
        for attribute in ("type", "base"):
            if node.get(attribute):
                return self.find(node, attribute, *TYPES)
        return _first_child(node, *TYPES)

    def _namespace_of(self, node: Element) -> str | None:
        file = self.file_of(node)
        form = node.get("form") or file.root.get(f"{local_name(node.tag)}FormDefault")
        is_qualified = form == "qualified" or node in file.root
        return file.namespace if file.namespace and is_qualified else None


def _recursion_error(definitions: list[Element]) -> SchemaError:
    names = filter(None, (definition.get("name") for definition in definitions))
    return SchemaError(RECURSIVE, f"{next(names, 'an element')} can contain itself")


def _to_stack_entries(
    members: list[_TypeMember], position: tuple, names: tuple, ancestor_types: tuple
) -> list:
    """Pair members with their tree positions, reversed so they are popped in declaration order."""
    entries = []
    for i, member in enumerate(members):
        ordinal = (
            i - len(members) if local_name(member.node.tag) == "attribute" else i + 1
        )
        entries.append((member, (*position, ordinal), names, ancestor_types))
    return entries[::-1]


def _occurs(node: Element, attribute: str) -> str:
    return node.get(attribute, "1").strip().lstrip("+0") or "0"


def _is_optional(node: Element) -> bool:
    if local_name(node.tag) == "attribute":
        return node.get("use") != "required"
    return _occurs(node, "minOccurs") == "0"


def _has_choice(definition: Element, members: list[_TypeMember]) -> bool:
    return _first_child(definition, "choice") is not None or any(
        m.in_choice for m in members
    )


def _first_child(node: Element, *kinds: str) -> Element | None:
    return next(iter(children(node, *kinds)), None)


def _is_complex(definition: Element | None) -> bool:
    if definition is None or local_name(definition.tag) != "complexType":
        return False
    return _first_child(definition, "simpleContent") is None


def _field_paths(key: Element) -> list[str]:
    return [field.get("xpath", "") for field in children(key, "field")]


def _strip_prefix(qname: str) -> str:
    return qname.rpartition(":")[2]
