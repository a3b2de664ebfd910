"""Readers and writers: input tables, CSV stages, stored tables, the catalog and JDBC databases."""
