"""Handwritten sample documents. All values, including personal ID numbers, are synthetic."""

from tests.support.results import rows_of


def export(*requisitions):
    return f"<DSET>{''.join(requisitions)}</DSET>"


def requisition(number, *codes, person="0000001234", received="01022024", specimen="1"):
    """Build the XML for a requisition with one specimen that has the given SNOMED codes."""
    diagnoses = "".join(
        f"<DIAG><SNOMEDKODE>{code}</SNOMEDKODE></DIAG>" for code in codes
    )
    return (
        f'<REKV inst="L1" rekvnr="{number}"><CPRNR>{person}</CPRNR><MODTDATO>{received}</MODTDATO>'
        f"<MATE><MATNR>{specimen}</MATNR>{diagnoses}</MATE></REKV>"
    )


def schema(body):
    return f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">{body}</xs:schema>'


def list_schema(entry_body):
    """Build an XSD whose root ``List`` has repeated ``Entry`` elements with the given content."""
    return schema(f"""
        <xs:element name="List"><xs:complexType><xs:sequence>
          <xs:element name="Entry" maxOccurs="unbounded"><xs:complexType>{entry_body}</xs:complexType>
          </xs:element>
        </xs:sequence></xs:complexType></xs:element>""")


def stored_codes(mart):
    """Return (requisition number, SNOMED code) for each stored diagnosis, joined on parent IDs."""
    joined_df = mart.sql("""
        SELECT r.rekvnr, d.snomedkode FROM `DSETREKVMATEDIAG` d
        LEFT JOIN `DSETREKVMATE` m ON m.row_id = d.parent_id
        LEFT JOIN `DSETREKV` r ON r.row_id = m.parent_id""")
    return sorted(rows_of(joined_df))
