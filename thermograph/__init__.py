"""thermograph: summaries of long land-temperature histories on Apache Spark.

The library turns city and country temperature readings (typed tables or raw
CSV landing files) into mean, maximum and minimum temperature per place by
year, century and whole record, plus a set of quality, trend and comparison
reports over the same readings.  Every job is expressed with the DataFrame API
so Catalyst plans it and the same code runs on a laptop or a cluster.
"""
