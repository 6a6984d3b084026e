"""Readers and parsers for warehouse tables, workbooks, text extracts, state files and logs."""
