"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables accept `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `<module>_sql` with equivalent DuckDB SQL for
the default parameters, which the tests use as the reference implementation.
"""
