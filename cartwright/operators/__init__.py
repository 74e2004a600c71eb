"""Table operators: payload parsing, latest-per-key, incremental upserts, type-2 history, ranking, checks."""
