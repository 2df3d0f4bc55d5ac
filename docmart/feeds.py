"""Layouts of the three built-in feeds. ``docmart.schemas.to_layout`` derives one from any XSD."""

from dataclasses import replace

from docmart.layout import (
    CHOSEN_BRANCH,
    OWN_NAME,
    OWN_TEXT,
    ColumnDomain,
    Field,
    Layout,
    Table,
)

DATASET = "DSET"
REQUISITION = "DSETREKV"
REQUISITION_COUNTS = "DSETREKVLPRP"
MATERIAL = "DSETREKVMATE"
MATERIAL_COUNTS = "DSETREKVMATELPRP"
DIAGNOSIS = "DSETREKVMATEDIAG"
# The three kinds of report text: gross description, microscopy and conclusion.
REPORT_TEXTS = {kind: MATERIAL + kind for kind in ("MAKR", "MIKR", "KONK")}

ITEM = "RootItem"
ITEM_TAG = "RootItemTag"
ITEM_STATE = "RootItemState"
ITEM_OPEN = "RootItemStateOpen"
ITEM_FILLED = "RootItemStateFilled"
ITEM_LINE = "RootItemStateFilledLine"

SLIDE = "Slide"
SLIDE_SCAN = "SlideScan"

# Leaf elements of a requisition, in export format order.
REQUISITION_LEAVES = """
    undafd undafdsor undyder undydersor undnr prioritet team cprnr cprnrmor kommune
    rekvafd rekvafdsor rekvyder rekvydersor stamafd stamafdsor folkeund
    rekvdato rekvklk modtdato modtklk forlsdato forlsklk svardato svarklk
    suppldato supplklk senedato seneklk stamansv
""".split()

# Lab-reported counts of blocks, slides, stains and analyses, in export format order.
LAB_MEASURES = """
    matantal paalmblok pamakblok stanstma frysblok biobank emblok biobcelle andcelle krommat
    glasalm glasmak immunalm ishutaelalm ishmtaelalm emgrid rorpcr rorflow glaskrom
    anapcra anapcrb anapcrc anapcrd anapcre immunfr emglas anadna ananerve glaseus antglas
    specfarv antcelle procana haste andenspc laanblok glasuf glasfrys
    immuntma ishutaeltma ishmtaeltma
""".split()

_OPTIONAL_TEXT = ColumnDomain(checks=(("maxLength", "255"),))
_TEXT = replace(_OPTIONAL_TEXT, required=True)
_BRANCH_NAME = ColumnDomain(checks=(("maxLength", "64"),))


def _attribute_field(name: str, domain: ColumnDomain = _OPTIONAL_TEXT) -> Field:
    return Field(name, domain, (f"@{name}",))


def _leaf_field(name: str, domain: ColumnDomain = _TEXT) -> Field:
    return Field(name, domain, (name,))


def _build_domain(
    data_type: str, required: bool = True, **facets: object
) -> ColumnDomain:
    checks = sorted((facet, str(facet_value)) for facet, facet_value in facets.items())
    return ColumnDomain(data_type, required, tuple(checks))


def _build_export_table(parent: str, element: str, *leaf_names: str) -> Table:
    leaf_fields = [
        _leaf_field(name, _build_domain("bigint") if name == "matnr" else _TEXT)
        for name in leaf_names
    ]
    fields = (_attribute_field("inst"), _attribute_field("rekvnr"), *leaf_fields)
    return Table(parent + element, element, parent, fields)


EXPORT_FEED = Layout(
    (
        Table(DATASET, "DSET"),
        _build_export_table(DATASET, "REKV", *REQUISITION_LEAVES),
        _build_export_table(REQUISITION, "LPRP", "mattype", *LAB_MEASURES),
        _build_export_table(REQUISITION, "MATE", "matnr", "mattype"),
        _build_export_table(MATERIAL, "LPRP", "mattype", *LAB_MEASURES),
        _build_export_table(
            MATERIAL, "DIAG", "matnr", "sekvensnr", "snomedkode", "fritekst"
        ),
        *(
            _build_export_table(MATERIAL, kind, "matnr", "sekvensnr", "fritekst")
            for kind in REPORT_TEXTS
        ),
    )
)

_ITEM_FIELDS = (
    _attribute_field("id", _TEXT),
    _attribute_field("currency", _build_domain("string", required=False, length=3)),
    _leaf_field("code", _build_domain("string", minLength=2, maxLength=12)),
    _leaf_field(
        "amount", _build_domain("decimal(18,6)", minInclusive=0, maxExclusive=100000)
    ),
    _leaf_field(
        "quantity",
        _build_domain("bigint", required=False, minExclusive=0, maxInclusive=999),
    ),
    _leaf_field("urgent", _build_domain("boolean")),
    _leaf_field(
        "dato",
        _build_domain("date", minInclusive="1900-01-01", maxInclusive="2099-12-31"),
    ),
)
_CHOICE_OPTION_FIELD = Field("choiceoption", _BRANCH_NAME, (CHOSEN_BRANCH,))
_CHOICE_PARENT_OPTION_FIELD = Field("choiceparentoption", _BRANCH_NAME, (OWN_NAME,))
_OPEN_FIELDS = (
    _CHOICE_PARENT_OPTION_FIELD,
    _leaf_field("note", _OPTIONAL_TEXT),
    _leaf_field("snomedkode", _OPTIONAL_TEXT),
)

ITEM_FEED = Layout(
    (
        Table("Root", "Root"),
        Table(ITEM, "Item", "Root", _ITEM_FIELDS, unique_keys=(("id",),)),
        Table(ITEM_TAG, "Tag", ITEM, (Field("tag", _TEXT, (OWN_TEXT,)),)),
        Table(
            ITEM_STATE,
            "State",
            ITEM,
            (_CHOICE_OPTION_FIELD,),
            branches=("Open", "Filled"),
        ),
        Table(ITEM_OPEN, "Open", ITEM_STATE, _OPEN_FIELDS),
        Table(ITEM_FILLED, "Filled", ITEM_STATE, (_CHOICE_PARENT_OPTION_FIELD,)),
        Table(ITEM_LINE, "Line", ITEM_FILLED, (_leaf_field("snomedkode"),)),
    )
)

_SLIDE_FIELDS = (
    _attribute_field("id", _TEXT),
    _leaf_field("lab"),
    _leaf_field("serial", _build_domain("bigint", required=False)),
    _leaf_field("stain", _OPTIONAL_TEXT),
)

SLIDE_FEED = Layout(
    (
        Table(
            SLIDE,
            "Slide",
            None,
            _SLIDE_FIELDS,
            unique_keys=(("id",), ("lab", "serial")),
        ),
        Table(
            SLIDE_SCAN,
            "Scan",
            SLIDE,
            (_leaf_field("scanner"), _leaf_field("zoom", _build_domain("bigint"))),
        ),
    )
)
