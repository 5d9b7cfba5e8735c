"""Sources and sinks: catalog tables, delimited text, JDBC."""
