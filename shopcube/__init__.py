"""shopcube: clean, normalise, audit and analyse retail order data on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   read the flat exports with declared schemas, write and publish tables;
* ``functions`` scalar column helpers (text, dates, money, ratios);
* ``operators`` the building blocks: cleaning, feature tagging, third-normal-form
  decomposition, constraint checks, order entry and the cube;
* ``plans``     whole jobs that read a folder of exports and return a result;
* ``streaming`` Structured Streaming jobs for order requests and export files.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
