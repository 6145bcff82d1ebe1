"""reelstream: movie-rating analytics and recommendation jobs on Apache Spark.

The package turns raw rating, tag, catalogue and link files into typed keyed
tables, publishes and decodes activity event topics, trains and serves
alternating-least-squares factor models, scores live event streams and builds
the rating dashboards that sit on top of them.

Layout:
    functions  column expressions (parsing, validation, message encoding)
    sources    file, table and topic readers and writers
    operators  DataFrame-to-DataFrame building blocks (keyed upsert, top-k, ...)
    plans      batch jobs composed from the operators
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
