"""Column-level building blocks: address parsing, day normalisation,
profile entry encoding and JSON document rendering."""
