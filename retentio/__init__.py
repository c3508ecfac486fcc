"""Customer-experience and churn-risk jobs on Spark.

Start with `retentio.plans.jobs` (one function per job, each taking a Spark
session and a source folder) or `retentio.streaming.refresh` for scheduled
and continuous publishing.
"""

__version__ = "0.1.0"
