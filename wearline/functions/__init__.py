"""Expression helpers: Spark SQL snippets and Arrow/NumPy conversions."""
