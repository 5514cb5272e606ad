"""Jobs of the venture-capital warehouse: star builds, analytics, quality reports and refreshes.

Functions named ``build_*`` or taking DataFrames do no I/O. Functions taking
``(spark, source_dir)`` read the source tables from a folder of table files and
return the job's result as a DataFrame.
"""
