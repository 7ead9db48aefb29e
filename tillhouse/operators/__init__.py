"""Domain-independent DataFrame operators: joins, merges, surrogate keys, history, data layout."""
