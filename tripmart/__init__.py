"""tripmart: a taxi-trip warehouse built as Spark DataFrame jobs.

Landing, modelling, quality checks, table edits, change tracking and
lineage analysis for monthly trip feeds, all expressed with the DataFrame
API so Catalyst plans them and they scale out with the data.
"""

__version__ = "0.1.0"
