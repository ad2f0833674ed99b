"""Named analytical jobs over a folder of tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it
needs and applies the operators; module constants ending in ``_SQL`` state the same
result in plain SQL over views named after the tables, for testing.
"""
