"""Column expressions (pyspark.sql.functions compositions) for CSV fields,
raw titles and number formatting; all run inside whole-stage codegen."""
