"""clustrum: cluster sensor readings in tables and streams with Spark.

The library turns tables or streams of numeric sensor readings into
features, clusters, assignments, evaluations and projections.  Every
step is a DataFrame job: cleaning and de-duplication are aggregations,
z-scoring joins per-group statistics, k-means iterations are grouped
partial aggregates over cached features, and streaming k-means keeps
its model as a versioned table updated inside ``foreachBatch``.  Only
model-sized data (a few centres, means and covariances) reaches the
Spark driver.
"""

__version__ = "0.1.0"
