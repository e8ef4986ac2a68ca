"""tillstar: a Spark-native retail sales warehouse.

The library enriches a feed of point-of-sale lines with customer and product
master data, loads the enriched rows into a star schema (one sales fact and
five dimensions), and answers analytical reports over the star.  Every step is
a DataFrame transformation, so the same code runs on a laptop and on a large
cluster; batch and streaming entry points share the same transforms.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
