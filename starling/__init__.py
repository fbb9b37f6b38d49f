"""starling: batch and streaming analytics for ratings, orders, friends, weather and
co-appearance graphs, written as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions shared by the jobs (parsing, validation, formatting)
* ``sources``    table readers, text-line readers and table/report writers
* ``operators``  DataFrame -> DataFrame analyses (summaries, popularity, similarity, graph, quality, sketches)
* ``plans``      end-to-end jobs that read the raw tables of a folder, run an analysis and write results
* ``streaming``  Structured Streaming versions of the ingest and summary jobs
"""

__version__ = "0.1.0"
