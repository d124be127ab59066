"""Domain-free DataFrame operators: deduplication, running totals, dense keys, profiles."""
