"""Column-level helpers: time conversion, lenient dates and report text."""
