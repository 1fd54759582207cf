"""Column expressions for cleaning, CSV and JSON parsing, lists, keys, numbers and dates. All run in the JVM."""
