"""End-to-end jobs built from the operators.

Each module exposes DataFrame-to-DataFrame jobs and ``run_*`` functions that
take a Spark session and the folder holding the landed tables.
"""
