"""I/O and storage: input schemas, streams, tables with atomic updates and the warehouse layout."""
