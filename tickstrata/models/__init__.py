"""Models trained on the price history. Each is stored in the ``models`` schema and loaded from there for scoring."""
