"""Pure Python reference model of the slide import, processing one record at a time."""

from tests.support.export_model import name_of, try_parse_xml, whole_number
from tests.support.results import table_rows


def import_with_two_unique_keys(data_dir):
    record_ids_by_key, stored_scans = {}, set()
    for row in table_rows(data_dir, "slide_files"):
        for slide_no, (values, scans) in enumerate(
            _valid_slides(row["content"]), start=1
        ):
            slide_id, lab, serial, _ = values
            record_id = row["file_id"], slide_no
            keys = [
                ("id", slide_id),
                *([("lab_serial", lab, serial)] * (serial is not None)),
            ]
            matched_key = next((key for key in keys if key in record_ids_by_key), None)
            if matched_key is None:
                record_ids_by_key |= dict.fromkeys(keys, record_id)
            stored_id = record_ids_by_key[matched_key or keys[0]]
            new_scans = {(stored_id, scan) for scan in scans} - stored_scans
            stored_scans |= new_scans
            decision = (
                ("skipped", matched_key[0]) if matched_key else ("inserted", None)
            )
            yield *record_id, slide_id, lab, serial, *decision, *stored_id, len(
                new_scans
            )


def _valid_slides(content):
    root = try_parse_xml(content)
    try:
        return [
            _parse_slide(element)
            for element in _find_outermost([] if root is None else [root], "slide")
        ]
    except ValueError:
        return []


def _find_outermost(elements, name):
    for element in elements:
        yield from (
            [element]
            if name_of(element.tag) == name
            else _find_outermost(element, name)
        )


def _parse_slide(element):
    slide_id = {name_of(key): value for key, value in element.items()}.get("id", "")
    leaves = _leaf_values(element)
    values = (
        _text(slide_id),
        _text(leaves.get("lab", "")),
        _parse_int(leaves["serial"]) if "serial" in leaves else None,
        _text(leaves.get("stain", "")),
    )
    scans = map(_leaf_values, _find_outermost(element, "scan"))
    return values, [
        (_text(s.get("scanner", "")), _parse_int(s.get("zoom", "0"))) for s in scans
    ]


def _leaf_values(element):
    return {
        name_of(e.tag): e.text for e in element if not len(e) and (e.text or "").strip()
    }


def _text(text):
    if len(text.rstrip(" ")) > 255:
        raise ValueError(text)
    return text


def _parse_int(text):
    if whole_number(text.strip()) is None:
        raise ValueError(text)
    return int(text)
