"""Jobs: the star load, reports, feed and master checks, analytics.

Functions taking a ``Star`` or DataFrames are the transforms; functions named
``run_*`` take a session and a data folder holding the input tables and
return the job's result as a DataFrame.
"""
