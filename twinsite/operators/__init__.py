"""Generic, table-agnostic DataFrame operators used by the jobs and reports."""
