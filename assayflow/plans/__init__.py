"""Sample-tracking jobs: extraction, the merged table, the batch job, reports and feed analyses.

Each query function takes ``(spark, data_dir)``, reads the exports of that folder and returns
a lazy DataFrame; the ``*_frame`` functions take DataFrames and do the work.
"""
