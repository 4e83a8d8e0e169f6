"""Readers and writers: text files, dated folders, records, tables, JDBC."""
