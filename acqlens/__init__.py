"""Customer-acquisition analytics on Spark.

Cohort lifetime value, rebuy health, return on ad spend, direct-mail holdout
lift, channel margin, acquisition cost and warehouse hygiene checks, plus the
preparation jobs (calendars, audiences, holdouts, spend grids) they rely on.
Every operator is a function from DataFrames to a lazy DataFrame.
"""

#: Raise this when a report's definition changes, so that stored reports are computed anew.
__version__ = "0.3"
