"""Column-level functions, all built from Spark SQL expressions (JVM side, codegen)."""
