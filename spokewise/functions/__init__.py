"""Column expressions composed of built-in Spark functions: ``Column -> Column``, no UDFs."""
