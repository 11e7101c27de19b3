"""clickmill: clean and load web-shop click logs and a product catalogue with PySpark.

Every step is a DataFrame transformation that Catalyst plans and Spark runs in
parallel; nothing passes whole through the driver.  See README.md for the
module map.
"""

__version__ = "0.1.0"
