"""eventlens: event-time analytics for shop clickstreams, logins, orders and payments on Spark.

Every job is a ``DataFrame -> DataFrame`` function built from Spark's own operators, so Catalyst
plans it and the same code runs on a laptop or a cluster. ``eventlens.plans`` holds ready-made jobs
over the raw event tables; ``eventlens.streaming`` runs them over tables replayed as streams.
"""

__version__ = "0.1.0"
