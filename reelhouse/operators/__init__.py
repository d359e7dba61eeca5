"""DataFrame transforms: filters, joins, aggregates and rankings."""
