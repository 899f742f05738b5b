"""Built-in queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that wrap a job with persisted output write it to a new directory under
`spark.checkpoint.dir`. To keep the output, call the job in `staylens.plans` or
`staylens.streaming` with your own output directory, or use the command line.
"""
