"""Numeric kernels that process one bounded batch of rows. Spark partitions, shuffles and combines the batches."""
