"""Reading raw tables, storing job outputs, and file-level utilities."""
