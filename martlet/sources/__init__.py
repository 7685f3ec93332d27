"""Sources and sinks: table files, the namespace catalog, JDBC and generators."""
