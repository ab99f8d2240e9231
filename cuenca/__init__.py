"""cuenca: neighborhood-level urban water analytics on Apache Spark.

Raw meter readings, census housing blocks, drought monitor rows, citizen water
reports and boundary geometry are cleaned and combined into neighborhood-level
answers: consumption and availability map layers, water feasibility, trends and
a searchable water profile. Every operator is a DataFrame job; nothing is
collected to the driver.
"""

__all__ = ["session", "schemas"]
