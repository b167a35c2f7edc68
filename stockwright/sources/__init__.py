"""Data sources and sinks: source tables, extracts, workbooks and stored results."""
