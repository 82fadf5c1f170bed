"""Data sources and sinks: tables, per-symbol files, databases and exports."""
