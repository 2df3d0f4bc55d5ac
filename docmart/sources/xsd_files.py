"""Load the files of an XML schema and resolve qualified names to components across them."""

import posixpath
from collections.abc import Callable, Iterator
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder

from docmart.sources.xml_records import MalformedXmlError, local_name, parse_xml

XSD_NAMESPACE = "http://www.w3.org/2001/XMLSchema"

# Reasons for rejecting a schema. If several apply, the first in this order is reported.
UNREADABLE = "unreadable"
MISSING_FILE = "missing_file"
UNRESOLVED = "unresolved"
RECURSIVE = "recursive"
TYPES = ("simpleType", "complexType")

# The built-in types of XML Schema 1.0, primitive and derived.
_BUILT_IN_TYPES = frozenset("""
    anyType anySimpleType string boolean decimal float double duration dateTime time date
    gYearMonth gYear gMonthDay gDay gMonth hexBinary base64Binary anyURI QName NOTATION
    normalizedString token language NMTOKEN NMTOKENS Name NCName ID IDREF IDREFS ENTITY ENTITIES
    integer nonPositiveInteger negativeInteger long int short byte nonNegativeInteger
    unsignedLong unsignedInt unsignedShort unsignedByte positiveInteger
""".split())

Content = str | bytes | None
# Returns the content of the file at a path, or raises KeyError or FileNotFoundError.
Loader = Callable[[str], Content]


class SchemaError(ValueError):
    """Raised when a schema cannot be mapped to tables; ``kind`` gives the reason."""

    def __init__(self, kind: str, detail: str):
        super().__init__(kind, detail)
        self.kind, self.detail = kind, detail

    def __str__(self) -> str:
        return f"the schema is refused as {self.kind}: {self.detail}"


class SchemaFile(NamedTuple):
    """A parsed XSD file. Without a target namespace, it inherits that of the including file."""

    path: str
    root: Element
    namespace: str


class SchemaSet:
    """A main XSD file and its transitive includes and imports, deduplicated."""

    def __init__(
        self, content: Content, path: str = "", loader: Loader = {}.__getitem__
    ):
        self.files: list[SchemaFile] = []
        self.missing_paths: list[str] = []
        self._homes: dict[Element, tuple[SchemaFile, dict[str, str]]] = {}
        self._components: dict[tuple[str, str], dict[str, Element]] = {}
        queue, seen = [(path, content, "")], set()
        for path, content, inherited_namespace in queue:
            root, prefixes = _parse_with_prefixes(content, path)
            file = SchemaFile(
                path, root, root.get("targetNamespace") or inherited_namespace
            )
            if (path, content, file.namespace) in seen:
                continue
            seen.add((path, content, file.namespace))
            self._enter(file, prefixes)
            for is_include, target in _iter_links(root, path):
                try:
                    queue.append(
                        (target, loader(target), file.namespace if is_include else "")
                    )
                except (KeyError, FileNotFoundError):
                    self.missing_paths.append(target)

    def file_of(self, node: Element) -> SchemaFile:
        return self._homes[node][0]

    def global_elements(self) -> list[Element]:
        elements = {}
        for file in self.files:
            for i, node in enumerate(children(file.root, "element")):
                elements.setdefault((file.path, i, node.get("name")), node)
        return list(elements.values())

    def find(self, node: Element, attribute: str, *kinds: str) -> Element | None:
        """Return the component an attribute references, or None if it is built-in or unknown.

        Falls back to the same name in another namespace, though ``unresolved`` still reports it.
        """
        namespace, name = self._expanded(node, attribute)
        if namespace == XSD_NAMESPACE:
            return None
        by_namespace = self._namesakes(name, kinds)
        return by_namespace.get(namespace, next(iter(by_namespace.values()), None))

    def unresolved(self) -> Iterator[str]:
        """Yield a description of each type, base or ref that is neither declared nor built-in."""
        for node, (file, _) in self._homes.items():
            if not node.tag.startswith(f"{{{XSD_NAMESPACE}}}"):
                continue
            for attribute in filter(node.attrib.__contains__, ("type", "base", "ref")):
                namespace, name = self._expanded(node, attribute)
                kinds = (local_name(node.tag),) if attribute == "ref" else TYPES
                if (
                    kinds == TYPES
                    and namespace == XSD_NAMESPACE
                    and name in _BUILT_IN_TYPES
                ):
                    continue
                if namespace not in self._namesakes(name, kinds):
                    yield f"{attribute} {node.get(attribute)} in {file.path or 'the schema'}"

    def _enter(self, file: SchemaFile, prefixes: dict[Element, dict[str, str]]) -> None:
        self.files.append(file)
        self._homes |= {node: (file, nsmap) for node, nsmap in prefixes.items()}
        for node in file.root:
            by_namespace = self._components.setdefault(
                (local_name(node.tag), node.get("name")), {}
            )
            by_namespace[file.namespace] = node

    def _namesakes(self, name: str, kinds: tuple[str, ...]) -> dict[str, Element]:
        matches = (self._components.get((kind, name), {}) for kind in reversed(kinds))
        return {
            namespace: node for nodes in matches for namespace, node in nodes.items()
        }

    def _expanded(self, node: Element, attribute: str) -> tuple[str | None, str]:
        """Expand a QName attribute to (namespace, local name). An unknown prefix maps to None."""
        file, prefixes = self._homes[node]
        prefix, _, name = node.get(attribute, "").strip().rpartition(":")
        namespace = prefixes.get(prefix)
        inherits_namespace = namespace == "" and not file.root.get("targetNamespace")
        return file.namespace if inherits_namespace else namespace, name


def linked_paths(content: Content, path: str) -> list[str]:
    """Return the paths a file includes or imports, or an empty list if it cannot be parsed."""
    try:
        return [target for _, target in _iter_links(parse_xml(content or ""), path)]
    except MalformedXmlError:
        return []


def children(node: Element, *kinds: str) -> list[Element]:
    return [child for child in node if local_name(child.tag) in kinds]


def _iter_links(root: Element, path: str) -> Iterator[tuple[bool, str]]:
    for link in children(root, "include", "import"):
        if (location := link.get("schemaLocation")) is not None:
            target = posixpath.normpath(
                posixpath.join(posixpath.dirname(path), location)
            )
            yield local_name(link.tag) == "include", target


def _parse_with_prefixes(
    content: Content, path: str
) -> tuple[Element, dict[Element, dict[str, str]]]:
    builder = _PrefixRecorder()
    try:
        return parse_xml(content or "", builder), builder.prefixes
    except MalformedXmlError as error:
        raise SchemaError(UNREADABLE, f"{path} {error}".strip()) from error


class _PrefixRecorder(TreeBuilder):
    """A tree builder that records the namespace prefixes in scope at each element."""

    def __init__(self) -> None:
        super().__init__()
        self.prefixes: dict[Element, dict[str, str]] = {}
        self._scopes = [{"": ""}]

    def start_ns(self, prefix: str, uri: str) -> None:
        self._scopes.append(self._scopes[-1] | {prefix: uri})

    def end_ns(self, prefix: str) -> None:
        self._scopes.pop()

    def start(self, tag: str, attributes: dict[str, str]) -> Element:
        element = super().start(tag, attributes)
        self.prefixes[element] = self._scopes[-1]
        return element
