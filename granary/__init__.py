"""granary: food-price and food-security analytics on Spark.

Turns landed market-price pages, macro-indicator pages and CSV price exports
into validated raw tables, monthly price marts, a year-over-year macro mart
and a 0-100 risk score per country and month, plus the serving queries,
alerts, data-quality checks and request metrics built on them.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver and nothing loops over countries.
"""

__version__ = "0.1.0"
