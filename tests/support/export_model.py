"""Pure Python reference implementations of the export queries.

Files and records are processed one at a time. Each query has a function of the same name
that returns its expected rows as tuples.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cache
from itertools import product
from xml.etree import ElementTree

from docmart.feeds import LAB_MEASURES, REQUISITION_LEAVES
from tests.support.results import table_rows

_TEXT_LEAVES = ["matnr", "sekvensnr", "fritekst"]
LEAVES = {
    "DSET": [],
    "DSETREKV": REQUISITION_LEAVES,
    "DSETREKVLPRP": ["mattype", *LAB_MEASURES],
    "DSETREKVMATE": ["matnr", "mattype"],
    "DSETREKVMATELPRP": ["mattype", *LAB_MEASURES],
    "DSETREKVMATEDIAG": ["matnr", "sekvensnr", "snomedkode", "fritekst"],
    "DSETREKVMATEMAKR": _TEXT_LEAVES,
    "DSETREKVMATEMIKR": _TEXT_LEAVES,
    "DSETREKVMATEKONK": _TEXT_LEAVES,
}


@dataclass
class Record:
    table: str
    number: int
    parent: "Record | None"
    attributes: dict
    leaves: dict = field(default_factory=dict)

    def __getitem__(self, column):
        if column in ("inst", "rekvnr"):
            return self.attributes.get(column)
        return (
            int(self.leaves.get(column, 0))
            if column == "matnr"
            else self.leaves.get(column, "")
        )

    @property
    def values(self):
        columns = ["inst", "rekvnr", *LEAVES[self.table]] if self.parent else []
        return tuple(self[column] for column in columns)

    @property
    def identity(self):
        return (self.table, self.values, self.parent.identity) if self.parent else ()

    @property
    def anchor(self):
        return self.parent.anchor if self.parent else self

    @property
    def requisition(self):
        return self if self.table == "DSETREKV" else self.parent.requisition

    def faults(self):
        keys = {
            column: self[column] or "" for column in ("inst", "rekvnr") if self.parent
        }
        for column, text in (keys | self.leaves).items():
            if column == "matnr" and whole_number(text.strip()) is None:
                yield column, "type"
            elif column != "matnr" and len(text.rstrip(" ")) > 255:
                yield column, "max_length"


class Export:
    def __init__(self, row):
        self.row, self.id = row, row["file_id"]
        self.records = []
        self.unknown = []
        self._counts = Counter()
        self.reason = self._read(row["content"])

    def of(self, *tables):
        return [record for record in self.records if record.table in tables]

    @property
    def stored(self):
        records = [] if self.reason else self.records
        return list(
            {(r.anchor.number, r.identity): r for r in reversed(records)}.values()
        )

    def _read(self, content):
        if content is None:
            return "unreadable"
        root = try_parse_xml(content)
        if root is None:
            return "malformed"
        self._visit(root, None)
        violated_rules = {
            rule for record in self.records for _, rule in record.faults()
        }
        return (
            "bad_number"
            if "type" in violated_rules
            else "too_long" if violated_rules else None
        )

    def _visit(self, element, parent):
        """Parse an element recursively and return whether it maps to a known table."""
        parent_table = parent.table if parent else ""
        table = parent_table + name_of(element.tag).upper()
        if table not in LEAVES or len(table) != len(parent_table) + 4:
            child_record_count = sum(self._visit(child, parent) for child in element)
            self.unknown.append(
                (parent_table, name_of(element.tag), child_record_count)
            )
            return False
        self._counts[table] += 1
        attributes = {name_of(key): value for key, value in element.items()}
        record = Record(table, self._counts[table], parent, attributes)
        self.records.append(record)
        for child in element:
            if len(child) or name_of(child.tag) not in LEAVES[table]:
                self._visit(child, record)
            elif (child.text or "").strip():
                record.leaves[name_of(child.tag)] = child.text
        return True


def try_parse_xml(content):
    try:
        return ElementTree.fromstring(content or "")
    except ElementTree.ParseError:
        return None


def whole_number(text):
    is_int64 = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def name_of(tag):
    return tag.split("}")[-1].lower()


@cache
def _load_exports(data_dir):
    rows = table_rows(data_dir, "export_files")
    return [Export(row) for row in rows if row["file_name"].lower().endswith(".xml")]


def _valid_exports(data_dir):
    return [export for export in _load_exports(data_dir) if not export.reason]


def _records(data_dir, *tables):
    return [
        (export.id, record)
        for export in _valid_exports(data_dir)
        for record in export.of(*tables)
    ]


def _stored_rows(data_dir):
    """Return the ID column name and stored rows for each table."""
    lab_counts = table_rows(data_dir, "lab_counts")
    texts = table_rows(data_dir, "report_texts")
    sources = {
        "DSETREKV": ("rekv_id", table_rows(data_dir, "requisitions")),
        "DSETREKVLPRP": (
            "lprp_id",
            [row for row in lab_counts if row["mate_id"] is None],
        ),
        "DSETREKVMATE": ("mate_id", table_rows(data_dir, "materials")),
        "DSETREKVMATELPRP": (
            "lprp_id",
            [row for row in lab_counts if row["mate_id"] is not None],
        ),
        "DSETREKVMATEDIAG": ("diag_id", table_rows(data_dir, "diagnoses")),
    }
    for kind in ("MAKR", "MIKR", "KONK"):
        sources["DSETREKVMATE" + kind] = (
            "text_id",
            [t for t in texts if t["text_kind"] == kind],
        )
    return sources


@cache
def _stored_identities(data_dir):
    """Return each stored row's identity by table and ID, with None if an ancestor is missing."""
    sources = _stored_rows(data_dir)
    identities = {table: {} for table in sources}
    for table, (id_column, rows) in sources.items():
        for row in rows:
            parent_table = table[:-4]
            parent = (
                identities[parent_table].get(row[sources[parent_table][0]])
                if parent_table in sources
                else ()
            )
            values = tuple(row[column] for column in ["inst", "rekvnr", *LEAVES[table]])
            identities[table][row[id_column]] = (
                None if parent is None else (table, values, parent)
            )
    return identities


def _parse_date(text):
    digits = re.sub("[ ./-]", "", text or "")
    try:
        return date(
            *map(int, re.fullmatch(r"(\d\d)(\d\d)(\d{4})", digits, re.A).groups()[::-1])
        )
    except (AttributeError, ValueError):
        return None


def _format_date(text):
    return (
        f"{text[:2]}-{text[2:4]}-{text[4:]}" if re.fullmatch("[0-9]{8}", text) else None
    )


def import_export_folder(data_dir):
    for export in _load_exports(data_dir):
        counts = Counter(record.table for record in export.stored)
        summary = "; ".join(f"{table}={counts[table]}" for table in sorted(counts))
        status = "failed" if export.reason else "imported"
        yield export.id, export.row["file_name"], status, counts.total(), summary


def import_append_all(data_dir):
    for export in _valid_exports(data_dir):
        for table in {record.table for record in export.records}:
            parents = {
                record.parent.number for record in export.of(table) if record.parent
            }
            yield export.id, table, len(export.of(table)), len(parents)


def merge_exports_into_mart(data_dir):
    for table, stored in _stored_identities(data_dir).items():
        incoming = [record.identity for _, record in _records(data_dir, table)]
        insert_count = len(set(incoming) - set(stored.values()))
        yield table, len(stored), insert_count, len(incoming) - insert_count, len(
            stored
        ) + insert_count


def import_dry_run(data_dir):
    for table, stored in _stored_identities(data_dir).items():
        existing = set(stored.values())
        for export in _valid_exports(data_dir):
            incoming = [record.identity for record in export.of(table)]
            new = [identity for identity in incoming if identity not in existing]
            insert_count = len(set(new))
            if incoming:
                yield export.id, table, insert_count, len(incoming) - len(new), len(
                    new
                ) - insert_count


def import_with_audit(data_dir):
    for export in _valid_exports(data_dir):
        events = Counter(
            {("skip-no-table", ""): len(export.unknown), ("file-summary", ""): 1}
        )
        events.update(("skip", record.table) for record in export.records)
        for record in export.stored:
            events["skip", record.table] -= 1
            events[
                "insert" if record.parent else "default-row-insert", record.table
            ] += 1
        yield from ((export.id, *key, count) for key, count in events.items() if count)


def import_resume_after_stop(data_dir):
    for table in LEAVES:
        row_count = len({record.identity for _, record in _records(data_dir, table)})
        yield table, row_count, row_count, 0


def import_into_sql_database(data_dir):
    for table, row_count, _, _ in import_resume_after_stop(data_dir):
        read_count = len(_records(data_dir, table))
        yield table, read_count, row_count, read_count - row_count, row_count


def watch_folder_import(data_dir):
    totals = defaultdict(Counter)
    for export in _load_exports(data_dir):
        status = "failed" if export.reason else "imported"
        totals[export.row["sender"]].update(
            [status, *(record.table for record in export.stored)]
        )
    columns = ["imported", "failed", "DSETREKV", "DSETREKVMATE", "DSETREKVMATEDIAG"]
    return [
        (sender, *(counts[column] for column in columns))
        for sender, counts in totals.items()
    ]


def poll_share_and_import(data_dir):
    versions, name_only_entries = {}, Counter()
    for entry in table_rows(data_dir, "ledger_entries"):
        if (entry["source_path"] or "").strip():
            versions[entry["source_path"].lower()] = (
                entry["size_bytes"],
                entry["modified_at"],
            )
        else:
            name_only_entries[entry["file_name"].lower()] += 1
    for export in _load_exports(data_dir):
        path = export.row["source_path"].lower()
        name = export.row["file_name"].lower()
        version = export.row["size_bytes"], export.row["modified_at"]
        if path not in versions and name_only_entries[name]:
            name_only_entries[name] -= 1
            versions[path] = version
        outcome = ("failed", 0) if export.reason else ("imported", len(export.records))
        is_known = versions.get(path) == version
        yield export.id, export.row["source_path"], *(
            ("known", 0) if is_known else outcome
        )
        versions[path] = version


def upsert_current_requisitions(data_dir):
    versions_by_key = defaultdict(list)
    incoming = [record for _, record in _records(data_dir, "DSETREKV")]
    for version in table_rows(data_dir, "requisitions") + incoming:
        if (version["inst"] or "").strip() and (version["rekvnr"] or "").strip():
            versions_by_key[version["inst"], version["rekvnr"]].append(version)
    for key, versions in versions_by_key.items():
        dates = [_parse_date(version["senedato"]) for version in versions]
        latest = versions[
            max((day.toordinal() if day else 0, i) for i, day in enumerate(dates))[1]
        ]
        action = "updated" if isinstance(latest, Record) else "kept"
        action = "inserted" if isinstance(versions[0], Record) else action
        yield *key, latest["cprnr"], latest["stamansv"], latest["senedato"], len(
            versions
        ), action


def existing_id_lookup(data_dir):
    ids_by_identity = defaultdict(list)
    for rekv_id, identity in _stored_identities(data_dir)["DSETREKV"].items():
        ids_by_identity[identity].append(rekv_id)
    for file_id, record in _records(data_dir, "DSETREKV"):
        matches = ids_by_identity[record.identity]
        yield file_id, record.number, min(matches, default=None), len(matches)


def assign_identity_ids(data_dir):
    assigned_ids = {}
    for table in ("DSETREKV", "DSETREKVMATE"):
        start_id = max(_stored_identities(data_dir)[table], default=0) + 1
        for new_id, (file_id, record) in enumerate(
            _records(data_dir, table), start=start_id
        ):
            assigned_ids[id(record)] = new_id
            yield table, new_id, file_id, record.number, assigned_ids.get(
                id(record.parent)
            )


def code_report_from_files(data_dir):
    for export in _valid_exports(data_dir):
        for record in export.stored:
            if record.table == "DSETREKVMATEDIAG":
                requisition = record.parent.parent
                dates = [
                    _format_date(requisition[leaf])
                    for leaf in REQUISITION_LEAVES
                    if leaf.endswith("dato")
                ]
                identifiers = (
                    requisition["cprnr"],
                    requisition["stamansv"],
                    requisition["rekvnr"] and requisition["rekvnr"][:64],
                )
                yield export.id, record["snomedkode"], *identifiers, *dates


def dataset_with_counts(data_dir):
    for export in _valid_exports(data_dir):
        for root in export.of("DSET"):
            child_values = [
                record.values for record in export.records if record.parent is root
            ]
            yield export.id, root.number, len(child_values), len(set(child_values))


def shred_requisitions(data_dir):
    for file_id, record in _records(data_dir, "DSETREKV"):
        leaves = map(record.leaves.get, REQUISITION_LEAVES)
        yield file_id, record.number, record["inst"], record["rekvnr"], *leaves


def shred_diagnoses_with_keys(data_dir):
    """Yield diagnosis rows with identity tuples in place of the generated keys."""
    for file_id, record in _records(data_dir, "DSETREKVMATEDIAG"):
        hierarchy = record.parent.parent, record.parent, record
        yield file_id, record.number, *(
            node.identity for node in hierarchy
        ), *record.values


def shred_report_texts(data_dir):
    for kind in ("MAKR", "MIKR", "KONK"):
        for file_id, text in _records(data_dir, "DSETREKVMATE" + kind):
            keys = (
                text.parent.parent["inst"],
                text.parent.parent["rekvnr"],
                text.parent["matnr"],
            )
            yield file_id, kind, text.number, *keys, text["sekvensnr"], text["fritekst"]


def shred_lab_counts(data_dir):
    for file_id, record in _records(data_dir, "DSETREKVLPRP", "DSETREKVMATELPRP"):
        for leaf in record.leaves.items():
            yield file_id, record.table, record.number, record.parent.number, *leaf


def unknown_elements_report(data_dir):
    occurrences_by_element = defaultdict(list)
    for export in _valid_exports(data_dir):
        for table, name, child_record_count in export.unknown:
            occurrences_by_element[table, name].append((export.id, child_record_count))
    for key, occurrences in occurrences_by_element.items():
        file_ids, child_record_counts = zip(*occurrences)
        yield *key, len(file_ids), len(set(file_ids)), min(file_ids), sum(
            child_record_counts
        )


def quarantine_export_files(data_dir):
    rejected = [export for export in _load_exports(data_dir) if export.reason]
    return [(e.id, e.row["sender"], e.row["file_name"], e.reason) for e in rejected]


def export_rejected_values(data_dir):
    records = [
        (export.id, record)
        for export in _load_exports(data_dir)
        for record in export.records
    ]
    return {
        (file_id, record.requisition.number, *violation)
        for file_id, record in records
        for violation in record.faults()
    }


def resent_export_files(data_dir):
    first_file_ids = {}
    for export in _valid_exports(data_dir):
        identities = frozenset(
            record.identity for record in export.records if record.parent
        )
        if identities and first_file_ids.setdefault(identities, export.id) != export.id:
            yield export.id, first_file_ids[identities]


def stored_rule_violations(data_dir):
    violations = defaultdict(list)
    for table, (id_column, rows) in _stored_rows(data_dir).items():
        for row, column in product(rows, ["inst", "rekvnr", *LEAVES[table]]):
            if row[column] is None and column in LEAVES[table]:
                violations[table, column, "missing"].append(row[id_column])
            elif len(str(row[column]).rstrip(" ")) > 255:
                violations[table, column, "max_length"].append(row[id_column])
    return [(*key, len(ids), min(ids)) for key, ids in violations.items()]


def backfilled_values_report(data_dir):
    record_counts = Counter()
    default_counts = Counter()
    for export in _valid_exports(data_dir):
        for record in export.records:
            group = export.row["sender"], record.table
            record_counts[group] += 1
            default_counts.update(
                (group, leaf) for leaf in LEAVES[record.table] - record.leaves.keys()
            )
    for (group, leaf), count in default_counts.items():
        yield *group, leaf, record_counts[group], count, "0" if leaf == "matnr" else ""


def stream_distinct_requisitions(data_dir):
    incoming = {record.identity for _, record in _records(data_dir, "DSETREKV")}
    return [
        values
        for _, values, _ in incoming
        - set(_stored_identities(data_dir)["DSETREKV"].values())
    ]


def serve_lasting_views(data_dir):
    def iter_view_names(record):
        has_children = any(table[:-4] == record.table for table in LEAVES)
        dates = (record[leaf] for leaf in LEAVES[record.table] if leaf.endswith("dato"))
        yield f"vw_{record.table}"
        yield from [f"vw_{record.table}_WithCounts"] * has_children
        yield from ["vw_Snomed"] * record.table.endswith("DIAG")
        yield from ["vw_DSETREKV_DateNormalizationIssues"] * (
            not all(map(_parse_date, dates))
        )

    initial_counts = Counter()
    total_counts = Counter()
    child_counts = Counter()
    for export in _load_exports(data_dir):
        view_names = [
            view for record in export.stored for view in iter_view_names(record)
        ]
        total_counts.update(view_names)
        initial_counts.update(view_names * _is_before_cutoff(export.row))
        child_counts.update(
            f"vw_{r.parent.table}_WithCounts" for r in export.stored if r.parent
        )
    count_views = [
        f"vw_{table}_WithCounts" for table in ("DSET", "DSETREKV", "DSETREKVMATE")
    ]
    other_views = [
        f"vw_{name}" for name in (*LEAVES, "Snomed", "DSETREKV_DateNormalizationIssues")
    ]
    for view in count_views + other_views:
        yield view, initial_counts[view], total_counts[view], (
            child_counts[view] if view in count_views else None
        )


def run_import_service(data_dir):
    rows = table_rows(data_dir, "export_files")
    archived = {row["file_name"].lower() for row in rows if _is_before_cutoff(row)}
    for path, row in sorted({row["source_path"].lower(): row for row in rows}.items()):
        name = row["file_name"].lower()
        export = Export(row)
        if not name.endswith(".xml") or path.count("\\") > 5:
            yield export.id, "ignored", 0, None, 0
        elif name in archived:
            archived.remove(name)
            yield export.id, "adopted", 0, 1, 0
        elif row["content"] is None:
            yield export.id, "copy_failed", 2, None, 0
        elif export.reason:
            yield export.id, "failed", 1, 2, 0
        else:
            yield export.id, "imported", 1, 1, len(export.records)


def _is_before_cutoff(row):
    return row["modified_at"].replace(tzinfo=UTC) < datetime(2024, 10, 1, tzinfo=UTC)
