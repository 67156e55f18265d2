"""Forest and land analysis jobs built from the operators.

Most jobs take a SparkSession and ``data_dir``, the directory containing the tables defined in
``terralap.sources.tables``, and return a DataFrame. Jobs that write tables also take a
``workspace`` directory; if omitted, a new workspace is created in the shared directory. Unless a
job states otherwise, touching geometries count as intersecting, unusable geometries never match,
and duplicate rows are counted separately.
"""
