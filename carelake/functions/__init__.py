"""Column expressions built only from ``pyspark.sql.functions``.

Every function returns a ``Column`` so it stays inside whole-stage codegen.
"""
