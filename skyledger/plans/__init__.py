"""Jobs: each reads the tables of a data folder, runs operators and, where
the job has side effects, writes its outputs.  Every job takes
``(spark, tables_dir)`` plus keyword parameters."""
