"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` and stays JVM-side."""
