"""Structured Streaming jobs. Each processes all available data, stops, and resumes from its checkpoint.

Late data is never dropped, so no job uses a watermark. Unbounded state is therefore kept in tables,
where it is columnar and pruned by date. Spark's state store holds only inherently small state:
one row per series or per time window.
"""
