"""Extract records and their raw string values from an XML document.

Spark's XML reader cannot descend through unknown wrapper elements, preserve document order across
differently spelled names or prefer a non-blank occurrence of a leaf, so this step runs in Python.
Type casting, validation, keys and all cross-file logic are left to Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple
from xml.etree import ElementTree

from docmart.layout import CHOSEN_BRANCH, OWN_NAME, OWN_TEXT, Layout

# ``number`` is a record's per-table sequence number in the file; ``sibling_no`` restarts per parent.
# ``ancestors`` holds the indexes, in the same array, of the enclosing records from the root down.
RECORDS_TYPE = (
    "array<struct<table_no: int, number: int, sibling_no: int, ancestors: array<int>, "
    "texts: array<string>>>"
)
# ``parent`` is the index of the enclosing record; ``passed`` counts the records directly inside.
UNKNOWN_TYPE = "array<struct<element: string, parent: int, passed: int>>"


class MalformedXmlError(ValueError):
    """Raised when content cannot be parsed as XML."""


@dataclass
class ExtractionSpec:
    """The fields and child records to extract from one table's elements. All keys are lowercase.

    An element that is neither a leaf nor one of the ``children`` starts an orphan record if it is
    listed in ``strays``.
    """

    table_no: int = -1
    element: str = ""
    width: int = 0
    slots: dict[str, int] = field(default_factory=dict)
    branches: dict[str, str] = field(default_factory=dict)
    children: dict[str, ExtractionSpec] = field(default_factory=dict)
    strays: dict[str, ExtractionSpec] = field(default_factory=dict)


class ExtractionResult(NamedTuple):
    """A document's records, unknown elements and count of values overwritten by later ones."""

    records: list[tuple]
    unknown: list[dict]
    values_replaced: int


def build_extraction_spec(layout: Layout) -> ExtractionSpec:
    """Build the document-level spec, whose children are the layout's root tables."""
    specs = {None: ExtractionSpec()}
    for table_no, table in enumerate(layout.tables):
        slots = {
            source: slot for slot, f in enumerate(table.fields) for source in f.sources
        }
        branches = {branch.lower(): branch for branch in table.branches}
        specs[table.name] = ExtractionSpec(
            table_no, table.element, len(table.fields), slots, branches
        )
        specs[table.parent].children.setdefault(
            table.element.lower(), specs[table.name]
        )
    return specs[None]


def parse_xml(
    content: str | bytes, builder: ElementTree.TreeBuilder | None = None
) -> ElementTree.Element:
    """Parse a document and return its root element. Bytes use the declared encoding."""
    try:
        return ElementTree.fromstring(content, ElementTree.XMLParser(target=builder))
    except (ElementTree.ParseError, ValueError, LookupError) as error:
        raise MalformedXmlError(str(error)) from error


def local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def extract_records(
    root: ElementTree.Element, document_spec: ExtractionSpec
) -> ExtractionResult:
    """Extract a document's records and unknown elements, both in document order.

    Unknown elements contribute no values, but records nested in them are extracted as if the
    wrapper were absent.
    """
    records, unknown, values_replaced = [], [], 0
    name_cache = _LowerLocalNameCache()
    table_counts = {}
    sibling_counts = {}
    stack = [(iter([root]), document_spec, None, (), None)]
    while stack:
        children, spec, values, ancestors, wrapper = stack[-1]
        leaf_slots = {} if wrapper else spec.slots
        child_specs = spec.children
        branches = spec.branches
        for element in children:
            name = name_cache[element.tag]
            is_leaf = name in leaf_slots and not len(element)
            if branches and name in branches and (is_leaf or name in child_specs):
                slot = spec.slots[CHOSEN_BRANCH]
                values[slot] = values[slot] or branches[name]
            if is_leaf and (text := element.text) and not text.isspace():
                slot = leaf_slots[name]
                if values[slot] and values[slot] != text:
                    values_replaced += 1
                values[slot] = text
            if name in child_specs or (not is_leaf and name in spec.strays):
                child_spec = child_specs.get(name) or spec.strays[name]
                parent_path = ancestors if name in child_specs else ()
                table_no = child_spec.table_no
                child_values = _extract_own_values(element, child_spec, name_cache)
                sibling_key = (table_no, parent_path)
                child_path = (*parent_path, len(records))
                record_no = table_counts[table_no] = table_counts.get(table_no, 0) + 1
                sibling_no = sibling_counts[sibling_key] = (
                    sibling_counts.get(sibling_key, 0) + 1
                )
                records.append(
                    (table_no, record_no, sibling_no, parent_path, child_values)
                )
                if wrapper:
                    wrapper["passed"] += 1
                stack.append(
                    (iter(element[:]), child_spec, child_values, child_path, None)
                )
                break
            if not is_leaf:
                parent = ancestors[-1] if ancestors else None
                unknown.append(
                    {"element": local_name(element.tag), "parent": parent, "passed": 0}
                )
                stack.append((iter(element[:]), spec, values, ancestors, unknown[-1]))
                break
        else:
            stack.pop()
    return ExtractionResult(records, unknown, values_replaced)


class _LowerLocalNameCache(dict):
    def __missing__(self, tag: str) -> str:
        name = self[tag] = local_name(tag).lower()
        return name


def _extract_own_values(
    element: ElementTree.Element, spec: ExtractionSpec, name_cache: dict
) -> list[str | None]:
    """Extract values from an element's own attributes, name and text, ignoring its children."""
    values = [None] * spec.width
    for attribute, value in element.items():
        slot = spec.slots.get("@" + name_cache[attribute])
        if slot is not None:
            values[slot] = value
    if OWN_NAME in spec.slots:
        values[spec.slots[OWN_NAME]] = spec.element
    if OWN_TEXT in spec.slots:
        text = "".join([element.text or "", *(child.tail or "" for child in element)])
        if text.strip():
            values[spec.slots[OWN_TEXT]] = text
    return values
