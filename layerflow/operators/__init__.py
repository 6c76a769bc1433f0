"""DataFrame operators: transforms, aggregates, merges, tables, versions, quality."""
