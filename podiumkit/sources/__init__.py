"""Sources and sinks: files, catalog tables, JDBC databases and stored SQL."""
