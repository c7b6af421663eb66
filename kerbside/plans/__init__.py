"""End-to-end jobs.

A job is a function that takes a SparkSession and the input directory and returns a DataFrame.
Jobs that filter trips take ``rules``. Jobs that write output take ``output_dir`` and return the
written data; by default they write to a new directory under ``spark.checkpoint.dir``.
Rerun with the same ``output_dir`` to overwrite, update or resume earlier output.
"""
