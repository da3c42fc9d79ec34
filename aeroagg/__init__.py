"""aeroagg: route-delay analytics on Apache Spark.

The library turns raw, comma-delimited airline on-time records into route delay
reports: mergeable per-route totals, truncated integer averages, exact rankings
and top-k reports, plus the data-quality, delivery, network and streaming jobs a
data team needs around them.  Every public function builds a lazy DataFrame plan;
Spark's optimizer decides the physical execution.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
