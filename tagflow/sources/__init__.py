"""Readers and writers: typed logs, SQL views, JSON lines, wire records, Avro and keyed logs."""
