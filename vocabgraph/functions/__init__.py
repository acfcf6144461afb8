"""Column expressions shared by the operators; all are built-in Spark functions."""

from vocabgraph.functions.names import domain_label, reltype
from vocabgraph.functions.text import csv_field, iso_date

__all__ = ["domain_label", "reltype", "csv_field", "iso_date"]
