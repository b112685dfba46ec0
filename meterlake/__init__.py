"""meterlake: taxi-trip analytics on Spark.

Raw meter exports are loaded into a bronze layer, cleaned and enriched into
silver, aggregated into gold tables and marts, checked for quality and served
as dashboard-ready DataFrames. A live trip feed is processed with Structured
Streaming into a current-trips table and its derived views.

Every function builds a Spark logical plan; nothing is collected to the driver
beyond scalar counts.
"""

__version__ = "0.5.0"
