"""Batch jobs. Each takes a SparkSession and a warehouse directory, and returns its result or report as a DataFrame.

Jobs that write output also take ``output_dir``; see `halocline.sources.warehouse.Warehouse.branch`.
Where a job can be expressed in plain SQL, ``sql/`` holds its reference query, and the tests compare the two.
"""
