"""Domain jobs. Each job is a pure function of DataFrames, plus a thin reader
taking ``(spark, root)`` that loads the raw tables of a landing root."""
