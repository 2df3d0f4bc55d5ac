"""Generate small input tables of edge cases: nulls, duplicates, skew, whitespace, malformed text.

All data is synthetic, including the personal ID numbers, passwords and corrupted files.
Values are drawn from small pools so that duplicate keys, ties and collisions are common.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from docmart.sources.tables import SCHEMAS
from tests.support.samples import schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# 30 minutes before daylight saving time starts in the test session's time zone.
_BASE_TIMESTAMP = datetime(2024, 3, 10, 9, 30, tzinfo=UTC)

BLANKS = [None, "", " ", "\N{NO-BREAK SPACE}\t"]
TEXTS = [
    *BLANKS,
    "a",
    "A",
    " a ",
    "NULL",
    "it's",
    'say "hi", ok',
    "one\r\ntwo",
    "cr\ronly",
    "end\n",
    "back\\slash",
    "#",
    "\N{GRINNING FACE}'" * 40,
    "æøå",
]
DATES = [
    *BLANKS,
    "01022020",
    "01-02-2020",
    " 01 02 2020",
    "31122022",
    "01012023",
    "15012023",
    "29022024",
    "29022023",
    "00000000",
    "01010000",
    "01010001",
    "10101582",
    "31129999",
    "1.2.2020",
    "01022020\n",
    "\t01022020",
    "20200102",
    "\N{FULLWIDTH DIGIT ZERO}1022020",
    "unknown",
]
PERSONS = [
    *BLANKS,
    "-",
    "1",
    "12",
    "1'3",
    "99-01",
    "9901",
    " 99 01",
    *map(str, range(9902, 9930)),
]
CODES = [*BLANKS, "T1", "t2", " T3\N{EM SPACE}", "M1", "M1", "m2 ", "M", "P1", "æ1"]
POSITIONS = [*BLANKS, "1", "1", "02", " 2 ", "10", "-1", "1234567890", "x", "3\n"]
NAMES = [
    "a.xml",
    "A.XML",
    "a.xml",
    "b.c.xml",
    "_d.xml",
    ".xml",
    "é f.xml",
    "g.tmp",
    " a.xml",
]
FOLDERS = [
    "\\\\s\\one\\",
    "\\\\S\\ONE\\",
    "\\\\s\\two\\",
    "\\\\s\\three\\",
    "\\\\s\\four\\",
    "",
]


def write_tables(output_dir, rows_by_table):
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def write_edge_case_tables(output_dir, seed):
    generator = _TableGenerator(seed)
    write_tables(output_dir, {name: getattr(generator, name)() for name in SCHEMAS})


class _TableGenerator(random.Random):
    """Seeded test data generator with one method per input table."""

    def rows(self, count, id_column, **pools):
        """Generate shuffled rows. Each column's pool is a list to sample from or a callable."""
        return [
            {id_column: 3 * i - 6}
            | {
                key: pool() if callable(pool) else self.choice(pool)
                for key, pool in pools.items()
            }
            for i in self.sample(range(count), count)
        ]

    def parent_id(self, parent_count):
        """Return a skewed foreign key: a third of the rows share a parent, and some are orphans."""
        return 3 if self.random() < 1 / 3 else 3 * self.randrange(parent_count + 5) - 6

    def moment(self):
        return _BASE_TIMESTAMP + timedelta(
            hours=self.choice([-7, 0, 0, 1, 15, 120]), microseconds=1
        )

    def some(self, generate, max_count):
        return "".join(generate() for _ in range(self.randint(0, max_count)))

    def damaged(self, text):
        return self.choice([None, "", text[:-3], text[: len(text) // 2], *[text] * 24])

    def shipped_twice(self, rows):
        return rows + self.choices(rows, k=len(rows) // 4)

    def stored(self, count, id_column, **pools):
        key_pools = {
            "inst": ["L1"] * 9 + ["l1", None, " "],
            "rekvnr": ["7"] * 6 + ["8", "9" * 70, "", None],
        }
        return self.rows(count, id_column, **key_pools, **pools)

    def requisitions(self):
        rows = self.stored(
            120,
            "rekv_id",
            dset_id=[1, 2, 3],
            cprnr=PERSONS,
            cprnrmor=PERSONS + [None] * 150,
            folkeund=[*BLANKS, "1", "1"],
            modtdato=DATES,
            svardato=DATES,
            senedato=DATES,
            stamansv=TEXTS,
        )
        blanks = dict.fromkeys(
            (c.split()[0] for c in SCHEMAS["requisitions"].split(", ")[4:]), ""
        )
        return [row | blanks if row["rekv_id"] < 60 else row for row in rows]

    def materials(self):
        return self.stored(
            150,
            "mate_id",
            rekv_id=lambda: self.parent_id(120),
            matnr=[0, 1, 1, -1, None],
            mattype=["", "", None],
        )

    def diagnoses(self):
        return self.stored(
            700,
            "diag_id",
            mate_id=lambda: self.parent_id(150),
            matnr=[0, 1, 1, None],
            sekvensnr=POSITIONS + [""] * 9,
            snomedkode=CODES + [f"M{i}" for i in range(12)],
            fritekst=TEXTS + [""] * 20,
        )

    def report_texts(self):
        return self.stored(
            400,
            "text_id",
            mate_id=lambda: self.parent_id(150),
            matnr=[0, 1, None],
            text_kind=["MAKR", "MIKR", "KONK", "KONK", "konk", "NOTE"],
            sekvensnr=POSITIONS,
            fritekst=TEXTS,
        )

    def lab_counts(self):
        return self.stored(
            150,
            "lprp_id",
            rekv_id=lambda: self.choice([None, self.parent_id(120)]),
            mate_id=lambda: self.choice([None, self.parent_id(150)]),
            matantal=POSITIONS,
            ishmtaeltma=[None, None, "0", "1,5"],
        )

    def element(self, name, content="", **attributes):
        tag = self.choice([name, name, name.lower(), f"p:{name}"])
        rendered_attrs = (
            f" {key}={quoteattr(value)}"
            for key, value in attributes.items()
            if value is not None
        )
        return (
            f'<{tag} xmlns:p="urn:made-up"{"".join(rendered_attrs)}>{content}</{tag}>'
        )

    def leaf(self, name, pool):
        def make_leaf():
            text = self.choice(pool) or ""
            variants = [escape(text)] * 4 + [
                f"<![CDATA[{text}]]>",
                f"<!-- -->{escape(text)}",
            ]
            return self.element(name, self.choice(variants))

        nested = self.element(name, self.element(name, "inner"))
        return self.choice(["", make_leaf() + make_leaf(), nested, *[make_leaf()] * 12])

    def record(self, name, content):
        inst = self.choice(["L1"] * 12 + ["", None])
        rekvnr = self.choice(["7"] * 6 + ["8", None])
        xml = self.element(name, content, inst=inst, REKVNR=rekvnr, note="unknown")
        return self.choice(
            [xml] * 6 + [xml * 2, self.element("Wrap", xml), f"<{name}/>"]
        )

    def export(self):
        numbers = ["1", "1", " +01 ", "0", ""] * 40 + ["1.0", str(2**63), str(-(2**63))]
        texts = TEXTS * 3 + [""] * 90 + ["x" * 255 + "  ", "x" * 256]

        def make_specimen_child():
            leaves = self.leaf("MATNR", numbers) + self.leaf("FRITEKST", texts)
            tag = self.choice(["DIAG", "DIAG", "MAKR", "MIKR", "KONK", "LPRP", "REKV"])
            return self.record(tag, leaves + self.leaf("SNOMEDKODE", ["M1", "T1", ""]))

        def make_requisition_child():
            lab_counts = self.record(
                "LPRP", self.leaf("Haste", POSITIONS) + self.leaf("MATTYPE", ["5"])
            )
            specimen = self.record(
                "MATE", self.leaf("MATNR", numbers) + self.some(make_specimen_child, 4)
            )
            return self.choice([lab_counts, specimen, specimen, "<DIAG/>"])

        def make_requisition():
            leaves = self.leaf("SENEDATO", DATES) + self.leaf("CPRNR", PERSONS)
            return self.record(
                "REKV", self.choice(["", leaves]) + self.some(make_requisition_child, 3)
            )

        def make_dataset():
            return self.element("DSET", self.some(make_requisition, 4))

        envelope = self.element("KUVERT", self.some(make_dataset, 3) + "<REKV/>")
        declaration = self.choice(["", '<?xml version="1.0" encoding="UTF-16"?>'])
        return self.damaged(
            declaration + self.choice([make_dataset(), make_dataset(), envelope])
        )

    def at_paths(self, rows, path_column):
        return [
            row | {path_column: self.choice(FOLDERS) + row["file_name"]} for row in rows
        ]

    def export_files(self):
        contents = [self.export() for _ in range(50)]
        rows = self.rows(
            70,
            "file_id",
            sender=["L1", "L2"],
            file_name=NAMES + ["../x/y.xml"],
            size_bytes=[1, 1, 2],
            modified_at=[_BASE_TIMESTAMP, self.moment()],
            content=contents,
        )
        return self.at_paths(rows, "source_path")

    def item(self):
        def weighted_pool(valid, invalid):
            return valid * (60 // len(valid)) + invalid

        def make_branch():
            lines = self.some(
                lambda: self.element("Line", self.leaf("Snomedkode", CODES)), 2
            )
            leaves = self.leaf("Note", weighted_pool(TEXTS, ["n" * 256])) + self.leaf(
                "Snomedkode", CODES
            )
            return self.choice(
                [self.element("Open", leaves), self.element("Filled", lines)]
            )

        amounts = weighted_pool(
            ["7.5", "7.50", " +.5", "1.", "-0.0000004", "0.0000005"],
            ["99999.9999995", "-1", "1e3", "1" * 13],
        )
        content = "".join(
            [
                self.element(
                    "Code",
                    self.choice(
                        weighted_pool(["AB", "AB  ", "x" * 12], ["", "A ", "x" * 13])
                    ),
                ),
                self.leaf("Amount", amounts),
                self.leaf(
                    "Quantity", weighted_pool(["1", "+999", ""], ["0", "1000", "1.0"])
                ),
                self.leaf("Urgent", weighted_pool(["1", "TRUE", " false "], ["yes"])),
                self.leaf(
                    "Dato",
                    weighted_pool(
                        ["2024-03-10", " "], ["2023-02-29", "1899-12-31", "2024-3-1"]
                    ),
                ),
                self.some(
                    lambda: self.element("Tag", escape(self.choice(TEXTS) or "")), 3
                ),
                self.some(lambda: self.element("State", self.some(make_branch, 2)), 2),
            ]
        )
        item_id = self.choice([None, "", "hot", "hot", "Hot", *map(str, range(9))])
        currency = self.choice(weighted_pool([None, "XTS", "XTS "], ["", "XT"]))
        xml = self.element("Item", content, id=item_id, currency=currency)
        return self.choice([xml, xml, self.element("Wrap", xml)])

    def item_files(self):
        return self.rows(
            80,
            "file_id",
            file_name=NAMES,
            modified_at=self.moment,
            content=lambda: self.damaged(self.element("Root", self.some(self.item, 3))),
        )

    def schema(self):
        built_ins = "string int decimal date ID anyURI duration boolean gYear unsignedByte".split()
        restrictions = [
            ("xs:string", "minLength=1 maxLength=4001"),
            ("xs:token", "length=3 pattern=a"),
            ("xs:anyURI", "maxLength=4000"),
            ("xs:decimal", "totalDigits=40 fractionDigits=39"),
            ("xs:decimal", "fractionDigits=2 minExclusive=0.0"),
            ("xs:decimal", "totalDigits=5"),
            ("xs:date", "maxInclusive=2099-12-31"),
            ("t:string", "minInclusive=1"),
        ]

        def make_simple_type(name_attr=""):
            base, facets = self.choice(restrictions)
            facet_xml = "".join(
                '<xs:{} value="{}"/>'.format(*f.split("=")) for f in facets.split()
            )
            restriction = f'<xs:restriction base="{base}">{facet_xml}</xs:restriction>'
            return f"<xs:simpleType {name_attr}>{restriction}</xs:simpleType>"

        def make_declaration(kind, name, depth, extra_attrs="", keys=""):
            variants = [(f'type="xs:{self.choice(built_ins)}"', "")] * 2
            variants += [
                ('type="t:string"', ""),
                ('type="t:Derived"', ""),
                ("", make_simple_type()),
            ]
            if depth > 0:
                variants += [
                    ('type="t:Shared"', ""),
                    *[("", make_complex_type(depth - 1))] * 2 * depth,
                ]
            type_attr, inline_type = self.choice(variants)
            return f'<xs:{kind} name="{name}" {type_attr} {extra_attrs}>{inline_type}{keys}</xs:{kind}>'

        def make_complex_type(depth, name_attr=""):
            compositor = self.choice(["sequence", "sequence", "choice", "all"])
            occurs = [
                "",
                "",
                'minOccurs="0"',
                'maxOccurs="1"',
                'minOccurs="0" maxOccurs="10"',
            ]
            children = "".join(
                make_declaration("element", child, depth, self.choice(occurs))
                for child in self.sample(_XML_NAMES, self.randint(0, 4))
            )
            attributes = "".join(
                make_declaration(
                    "attribute", name.upper(), 0, self.choice(["", 'use="required"'])
                )
                for name in self.sample(_XML_NAMES, self.randint(0, 2))
            )
            content = f"<xs:{compositor}>{children}</xs:{compositor}>{attributes}"
            return f"<xs:complexType {name_attr}>{content}</xs:complexType>"

        def make_key():
            paths = (
                self.choice(["", "@", "x/t:"]) + name
                for name in self.sample(_XML_NAMES, 3)
            )
            fields = "".join(f'<xs:field xpath="{path}"/>' for path in paths)
            return f'<xs:key name="k"><xs:selector xpath="."/>{fields}</xs:key>'

        roots = self.sample(["a", "A-b", "root", "_1"], self.randint(0, 2))
        namespace = self.choice(
            ["urn:x:one", "URN:X:ONE", "http://made-up.example/v1.2/", None]
        )
        xsd = (
            '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema" '
            + (
                f'targetNamespace="{namespace}" xmlns:t="{namespace}">'
                if namespace
                else ">"
            )
            + '<xs:simpleType name="string"><xs:restriction base="xs:short"/></xs:simpleType>'
            + make_simple_type('name="Derived"')
            + make_complex_type(0, 'name="Shared"')
            + "".join(
                make_declaration("element", root, 3, keys=self.some(make_key, 2))
                for root in roots
            )
            + "</xs:schema>"
        )
        return self.damaged(xsd if namespace else xsd.replace('"t:', '"'))

    def example(self, depth=4):
        name = self.choice(["a", "root"] if depth == 4 else _XML_NAMES)
        if depth == 0 or self.random() < 0.3:
            return self.element(name, self.choice(["x", "x", " "]))
        return self.element(
            name, self.some(lambda: self.example(depth - 1), 6), b="", AB="1"
        )

    def schema_files(self):
        return self.rows(
            60,
            "schema_id",
            feed=["f", "f", "g"],
            feed_version=[1, 2, 5],
            file_name=["s.xsd", "t.xsd"],
            content=self.schema,
            example_xml=lambda: self.damaged(self.example()),
        )

    def file_name(self):
        return self.choice(
            [*NAMES, "line\nbreak.xml", f"n{self.randrange(30)}.xml"]
            + [f"n{self.randrange(90)}.xml" for _ in range(4)]
        )

    def folder_listings(self):
        rows = self.rows(
            300,
            "listing_id",
            polled_at=self.moment,
            file_name=self.file_name,
            size_bytes=[1, 1, 2],
            place=["remote"] * 30 + ["in", "imported", "error", "Remote"],
            modified_at=self.moment,
        )
        return self.at_paths(rows, "full_path")

    def ledger_entries(self):
        rows = self.rows(
            50,
            "entry_id",
            file_name=self.file_name,
            size_bytes=[1, 1, 2],
            status=[0, 1, 2],
            modified_at=lambda: self.choice(
                [None, _BASE_TIMESTAMP, self.moment(), self.moment()]
            ),
            local_path=[None, "", *("d:\\Import\\in\\" + name for name in NAMES)],
            updated_at=self.moment,
        )
        return [
            row | {"source_path": self.choice([row["source_path"]] * 6 + BLANKS)}
            for row in self.at_paths(rows, "source_path")
        ]

    def audit_line(self):
        def make_number():
            return self.choice(
                [str(self.randrange(40))] * 9 + ["", "007", "-1", " 1", "9" * 19]
            )

        times = ["2024-03-10T02:30:00"] * 20 + [
            "2024-02-30T00:00:00",
            "2024-03-10",
            "Timestamp",
        ]
        events = ["insert"] * 4 + [
            "skip",
            "default-row-insert",
            "file-summary",
            "Insert",
            "",
        ]
        fields = [
            self.choice(times),
            self.choice([*NAMES, "", f"{self.random()}.xml"]),
            self.choice(events),
            "E",
            self.choice(["A", "A", "B", "a", ""]),
            make_number(),
            self.choice(["A", "A", "B", ""]),
            make_number(),
            make_number(),
            make_number(),
            self.choice([*TEXTS, *["0", "1"] * 9]),
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            self.choice([fields] * 30 + [fields + ["x"]])
        )
        return self.damaged(buffer.getvalue().removesuffix("\r\n"))

    def audit_lines(self):
        return self.shipped_twice(self.rows(500, "line_id", line=self.audit_line))

    def event_line(self):
        tables = self.sample(
            ["DSET", "DSETREKV", "dsetrekv", "DSETREKVMATE", "Æ"], self.randint(0, 4)
        )
        fields = {
            "file": self.file_name(),
            "totalRows": self.choice([None, 0, 5]),
            "durationMs": self.choice([None, self.randrange(1000), self.randrange(9)]),
            "byTable": {name: self.choice([None, *range(9)]) for name in tables},
            "error": self.choice(TEXTS),
            "dest": self.choice(["D:\\in\\", ""]) + self.file_name(),
        }
        event = {
            "ts": self.choice(
                [self.moment().strftime("%Y-%m-%dT%H:%M:%S.%f9Z")] * 30 + ["soon"]
            ),
            "type": self.choice(
                ["file-success"] * 4 + ["file-failure", "remote-copy"] * 2 + ["other"]
            ),
            **dict(self.sample(sorted(fields.items()), 5)),
        }
        line = json.dumps(event)
        return self.damaged(
            self.choice([line] * 40 + [f"[{line}]", line * 2, line[:-1]])
        )

    def free_line(self):
        tokens = [
            "--connection",
            "--CONNECTION=",
            '"a b"',
            "'c;d'",
            "Password",
            "pwd=",
            "myPwd",
            "=",
            " = ",
            " ",
            " ",
            ";",
            '"',
            "'",
            "\n",
            "made-up",
        ]
        value = self.choice(["1", "TRUE", "Yes", "on", " 1", "", "a=b", "1\n"])
        prefix = self.choice(["t", "t", "", "t u"])
        flag = self.choice(["A_1", "a_1", "é"])
        setting = f"{prefix} Setting {flag}="
        return self.choice(
            [setting + value, self.some(lambda: self.choice(tokens), 12)]
        )

    def log_lines(self):
        generators = {
            "events": self.event_line,
            "history": lambda: self.choice(
                [*BLANKS, self.file_name(), f" {self.file_name().upper()}\r"]
            ),
            "startup": self.free_line,
            "import": self.free_line,
        }
        rows = self.rows(
            1000,
            "line_id",
            log_name=["events"] * 12 + ["startup", "import"] * 6 + ["history"],
        )
        return self.shipped_twice(
            [row | {"line": generators[row["log_name"]]()} for row in rows]
        )

    def slide(self):
        def make_scan():
            zooms = ["", "20", " 020", "40"] * 20 + ["x"]
            return self.element(
                "Scan", self.leaf("Scanner", TEXTS[:6]) + self.leaf("Zoom", zooms)
            )

        serials = ["", "", "+1", *map(str, range(12))]
        content = self.leaf("Lab", ["", "a", "A"]) + self.leaf("Serial", serials)
        slide_id = self.choice([None, "", *(f"s{i}" for i in range(40))])
        return self.element("Slide", content + self.some(make_scan, 3), id=slide_id)

    def slide_files(self):
        return self.rows(
            60,
            "file_id",
            file_name=NAMES,
            modified_at=self.moment,
            content=lambda: self.damaged(
                self.element("Delivery", self.some(self.slide, 4))
            ),
        )

    def schema_set_files(self):
        def make_xsd(root_attrs, body):
            return schema(body).replace(">", f" {root_attrs}>", 1)

        def make_schema_set():
            type_ref = self.choice(["xs:date"] * 6 + ["p:T", "T", "q:T"])
            return {
                "main.xsd": make_xsd(
                    'targetNamespace="urn:a" xmlns:p="urn:a" xmlns="urn:b"',
                    """
                    <xs:include schemaLocation="sub/t.xsd"/><xs:import schemaLocation="t.xsd"/>
                    <xs:element name="A"><xs:complexType><xs:complexContent><xs:extension base="T">
                      <xs:choice><xs:element ref="p:B" maxOccurs="2"/>
                        <xs:element name="C" type="p:T"/><xs:element ref="E"/></xs:choice>
                    </xs:extension></xs:complexContent></xs:complexType></xs:element>""",
                ),
                "sub/t.xsd": make_xsd(
                    "",
                    """
                    <xs:include schemaLocation="../main.xsd"/><xs:element name="B" type="T"/>
                    <xs:simpleType name="T"><xs:restriction base="xs:int"/></xs:simpleType>""",
                ),
                "t.xsd": make_xsd(
                    'targetNamespace="urn:b" xmlns:p="urn:b"',
                    f"""
                    <xs:element name="E" type="xs:string"/>
                    <xs:complexType name="T"><xs:sequence><xs:element name="D" type="{type_ref}"/>
                    </xs:sequence><xs:attribute name="Id" use="required"/></xs:complexType>""",
                ),
            }

        files = [
            {"feed": f"f{i}", "file_path": path, "is_main": path == "main.xsd"}
            | {"content": self.damaged(text)}
            for i in range(24)
            for path, text in [
                *make_schema_set().items(),
                *[("t.xsd", "<outdated")] * (i % 2),
            ]
            if self.random() < 0.95
        ]
        return [row | {"xsd_id": i} for i, row in enumerate(files)]

    def feed_files(self):
        def make_element(depth=3):
            children = self.some(lambda: make_element(depth - 1), depth)
            content = children or escape(self.choice(TEXTS) or "")
            return self.element(
                self.choice("AABCDEX"), content, id=self.choice([None, "", "1"])
            )

        return self.rows(
            400,
            "file_id",
            xsd_id=[None, *range(30)],
            file_name=NAMES,
            content=lambda: self.damaged(make_element()),
        )


# Several of these names collide after normalization.
_XML_NAMES = [
    "b",
    "c",
    "ab",
    "a-b",
    "a.b",
    "b_c",
    "_1",
    "n1",
    "_",
    "id",
    "æble",
    "ChoiceOption",
]
