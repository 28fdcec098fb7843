"""tidemark: warehouse modeling and analytics patterns as Spark jobs.

Cumulative dimensions, type-2 history, date lists and bitmasks, reduced
monthly facts, lifecycle states, grouping-set reports, streaks and rolling
windows, bucketed join pipelines, sessionization, experiment metrics and
data-quality checks, each written with Spark's DataFrame API.
"""

__version__ = "0.1.0"
