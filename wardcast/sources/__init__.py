"""Data I/O: schema definitions, stored tables, JSON documents and the relational warehouse."""
