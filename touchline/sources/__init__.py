"""Sources and sinks: input tables, downloaded CSV bodies, the raw slice table and published tables."""
