"""changelake: database change logs to analytical tables on Spark.

Bronze decodes change topics into append-only change rows, silver keeps the
newest row of every key, gold joins orders with their lines, customer,
payments and shipments and loads them into a warehouse table past a
high-water mark. See ``changelake.plans`` for whole jobs.
"""

__version__ = "0.1.0"
