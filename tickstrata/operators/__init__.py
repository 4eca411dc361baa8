"""Domain-agnostic DataFrame operators, parameterized by keys, sort order and measures."""
