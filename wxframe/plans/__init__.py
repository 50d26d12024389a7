"""Whole jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters; jobs that
write (snapshots, forecast files, models, quarantine tables) put their output
in fresh folders under the shared store (see ``wxframe.session``).
"""
