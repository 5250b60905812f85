"""Row-level expressions built from Spark's built-in functions.

Helpers with a `_sql` suffix take and return SQL strings. They are used where an expression is
generated for dozens of fields, since building it from Column objects costs one JVM call per node.
"""
