"""Data sources and sinks: catalog tables, files, the bank API and databases."""
