"""Column expressions (``Column -> Column``) used by the operators. All are native Spark SQL."""
