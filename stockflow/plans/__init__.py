"""Ready-made jobs: each reads the tables under a base directory and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
dataset per table (``replica_snapshots``, ``user_groups``, ``storage_nodes``,
``snapshot_lines``, ``dump_listing``).  Jobs compose the operators; they add
no logic of their own beyond fixing parameters.
"""
