"""Sources and sinks: tables, CSV, JSON lines, topics and model folders."""
