"""Reports on the health of the feed and of the pipeline itself."""
