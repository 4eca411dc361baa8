"""Column expressions for dates and times, strict JSON parsing and surrogate keys. All run in the JVM."""
