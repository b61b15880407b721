"""sparktally: text, link-graph, stream, wide-column and vector analytics on Spark.

Every job is a plain function from DataFrames to DataFrames, built from Spark's
own operators so that Catalyst can prune, push down and pipeline the work.
Sub-packages:

* ``sources``   readers and writers for the line formats the jobs consume
* ``functions`` column expressions shared by the jobs (tokenizers, id parsers)
* ``operators`` reusable DataFrame operators (counts, top-k, graphs, models)
* ``plans``     the end-to-end jobs, each reading named tables from a folder
* ``streaming`` Structured Streaming versions of the counting jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
