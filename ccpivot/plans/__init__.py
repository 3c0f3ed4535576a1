"""Ready-made jobs over a folder of tables, one function per job.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write files take their output folder as an optional argument and otherwise
use a fresh folder under the session's checkpoint folder.
"""
