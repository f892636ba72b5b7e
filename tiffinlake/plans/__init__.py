"""Prebuilt jobs, grouped by domain. Each job takes a SparkSession and an input directory and returns its result.

Jobs that write tables also accept `output`, the warehouse directory, which defaults to a new directory under
`spark.checkpoint.dir`. Most jobs have an accompanying `<job>.sql` reference query that the tests compare
their results against.
"""
