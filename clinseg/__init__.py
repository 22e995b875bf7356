"""clinseg: clinical notes to patient risk segments, on Spark.

Free-text clinical notes are landed as JSON documents, catalogued as health
records, turned into long-format extracted facts, pivoted into a numeric
matrix, standardized, clustered (overall and inside each medical department)
and summarised as report tables.  Every step is a DataFrame -> DataFrame
function; the jobs in :mod:`clinseg.plans` read a folder of Parquet tables and
compose them.
"""
