"""Pure Python reference implementations of the item queries, each named after its query."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.support.export_model import name_of, try_parse_xml, whole_number
from tests.support.results import table_rows

_VALUE_COLUMNS = ["currency", "code", "amount", "quantity", "urgent", "dato"]


class Item:
    def __init__(self, element):
        self.faults = set()
        attributes = {name_of(key): value for key, value in element.items()}
        self.id = self._text("id", self._required("id", attributes.get("id"), ""))
        self.currency = attributes.get("currency")
        if self.currency is not None and len(self.currency.rstrip(" ")) != 3:
            self.faults.add(("currency", "length"))

        def read_required(column, default):
            return self._required(column, _last_leaf_text(element, column), default)

        self.code = self._text("code", read_required("code", ""), 2, 12)
        amount = read_required("amount", "0")
        quantity = _last_leaf_text(element, "quantity")
        self.amount = self._typed(
            "amount", amount, _parse_decimal, 0, Decimal("99999.999999")
        )
        self.quantity = quantity and self._typed(
            "quantity", quantity, whole_number, 1, 999
        )
        self.urgent = self._typed(
            "urgent", read_required("urgent", "0"), _parse_boolean, False, True
        )
        raw_date = read_required("dato", "1900-01-01")
        self.dato = self._typed(
            "dato", raw_date, _parse_date, date(1900, 1, 1), date(2099, 12, 31)
        )
        self.tags = [
            self._text("tag", self._required("tag", _own_text(tag), ""))
            for tag in _find_records(element, "tag")
        ]
        self.states = [
            [self._branch(branch) for branch in _find_records(state, "open", "filled")]
            for state in _find_records(element, "state")
        ]

    @property
    def values(self):
        return [getattr(self, column) for column in _VALUE_COLUMNS]

    def _branch(self, element):
        """Validate a choice branch and return its name and SNOMED codes."""
        if name_of(element.tag) == "open":
            self._text("note", _last_leaf_text(element, "note"))
            return "Open", [
                self._text("snomedkode", _last_leaf_text(element, "snomedkode"))
            ]
        lines = _find_records(element, "line")
        codes = [
            self._required("snomedkode", _last_leaf_text(line, "snomedkode"), "")
            for line in lines
        ]
        return "Filled", [self._text("snomedkode", code) for code in codes]

    def _required(self, column, text, default):
        if text is None:
            self.faults.add((column, "missing"))
        return default if text is None else text

    def _text(self, column, text, shortest=0, longest=255):
        if text is not None and not shortest <= len(text.rstrip(" ")) <= longest:
            self.faults.add(
                (
                    column,
                    "max_length" if len(text.rstrip(" ")) > longest else "min_length",
                )
            )
        return text

    def _typed(self, column, text, parser, min_value, max_value):
        value = parser(text.strip())
        if value is None:
            self.faults.add((column, "type"))
        elif not min_value <= value <= max_value:
            self.faults.add((column, "min" if value < min_value else "max"))
        return value


def _parse_decimal(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    value = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return value if abs(value) < 10**12 else None


def _parse_boolean(text):
    return {"true": True, "1": True, "false": False, "0": False}.get(text.lower())


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def _own_text(element):
    return element.text if (element.text or "").strip() else None


def _last_leaf_text(element, name):
    texts = [
        _own_text(child)
        for child in element
        if name_of(child.tag) == name and not len(child)
    ]
    return next(filter(None, reversed(texts)), None)


def _find_records(elements, *names):
    for child in elements:
        yield from (
            [child] if name_of(child.tag) in names else _find_records(child, *names)
        )


@cache
def _files(data_dir):
    documents = {
        row["file_id"]: try_parse_xml(row["content"])
        for row in table_rows(data_dir, "item_files")
    }
    return {
        file_id: [
            Item(item)
            for root in _find_records([doc], "root")
            for item in _find_records(root, "item")
        ]
        for file_id, doc in documents.items()
        if doc is not None
    }


def _valid_items(data_dir):
    for file_id, items in _files(data_dir).items():
        if all(rule == "missing" for item in items for _, rule in item.faults):
            yield from (
                (file_id, item_no, item) for item_no, item in enumerate(items, start=1)
            )


def import_item_feed(data_dir):
    first_by_id, tags = {}, defaultdict(set)
    for file_id, _, item in _valid_items(data_dir):
        first_by_id.setdefault(item.id, (file_id, *item.values))
        tags[item.id].update(item.tags)
    return [(item_id, *row, len(tags[item_id])) for item_id, row in first_by_id.items()]


def item_key_conflicts(data_dir):
    first_by_id = {}
    for file_id, item_no, item in _valid_items(data_dir):
        first_file_id, first_item = first_by_id.setdefault(item.id, (file_id, item))
        changed_columns = [
            name
            for name, old, new in zip(_VALUE_COLUMNS, first_item.values, item.values)
            if old != new
        ]
        if changed_columns:
            yield file_id, item_no, item.id, first_file_id, ",".join(changed_columns)


def item_tags(data_dir):
    for file_id, item_no, item in _valid_items(data_dir):
        for tag_no, tag in enumerate(item.tags, start=1):
            yield file_id, item_no, tag_no, item.id, tag


def item_code_report(data_dir):
    sources = {
        "Open": ("RootItemStateOpen", "Open"),
        "Filled": ("RootItemStateFilledLine", None),
    }
    for file_id, _, item in _valid_items(data_dir):
        for name, codes in (branch for state in item.states for branch in state):
            for code in codes:
                yield file_id, item.id, code, None, *sources[name], item.dato.strftime(
                    "%d-%m-%Y"
                )


def item_choice_branches(data_dir):
    state_counts = defaultdict(int)
    for file_id, _, item in _valid_items(data_dir):
        for state in item.states:
            state_counts[file_id] += 1
            branch_names = [name for name, _ in state]
            line_count = sum(len(codes) for name, codes in state if name == "Filled")
            counts = (
                branch_names.count("Open"),
                branch_names.count("Filled"),
                line_count,
            )
            yield file_id, state_counts[file_id], item.id, next(
                iter(branch_names), None
            ), *counts


def item_rule_violations(data_dir):
    for file_id, items in _files(data_dir).items():
        for item_no, item in enumerate(items, start=1):
            for column, rule in item.faults:
                yield file_id, item_no, column, rule, rule != "missing"
