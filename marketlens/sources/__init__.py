"""Sources and sinks: typed table readers, keyed snapshot stores, JDBC load."""
