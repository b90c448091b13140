"""campusflow: Spark jobs for institutional records.

Finance exports that send each transaction once, course-feed extracts, housing
and badge reports, identity and card reconciliation, grading-period repairs,
CSV drop consolidation and table extraction from landed HTML pages, all written
as DataFrame transformations so that they scale out with the cluster.
"""

__version__ = "0.1.0"
