"""Road-collision analytics on Apache Spark.

Reads vehicle-unit, person, charge, damaged-property and licence extracts from any Spark file
source and answers road-safety questions about them - fatalities, airbags, hit-and-runs,
alcohol, speeding and insured damage - as lazy DataFrame plans that scale with the cluster.
"""

__version__ = "0.1.0"
