"""Jobs that operate on the entire crew table: merges, audits and exports."""
