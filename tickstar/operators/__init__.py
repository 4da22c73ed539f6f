"""DataFrame -> DataFrame operators: dimensions, lookups, keys, facts and reports."""
