"""Generic DataFrame operators that take column names and work on any
table: keyed merges and schema-evolving appends, data quality checks,
set-based edits, distributed running totals, snapshot and row diffs, graph
walks, table browsing, and joins whose broadcast side is size-checked."""
