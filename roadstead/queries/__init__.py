"""Every job and report as a function of ``(spark, folder)``, where the folder is an ``Archive``.

Queries run the library end to end with default settings. No existing warehouse is required: job
output is written to shared scratch space. The reference SQL definitions are in ``sql/``.
"""
