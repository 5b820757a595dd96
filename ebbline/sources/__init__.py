"""Readers and writers for workbooks, tables, the editable customer master and published versions."""
