"""Parse a corpus of XML schemas and derive a relational model from each schema."""
