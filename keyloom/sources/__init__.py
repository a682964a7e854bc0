"""Readers and writers: input tables, upload lines, landed files, the
processed archive, the Avro backup store and JDBC tables."""
