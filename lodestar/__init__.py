"""lodestar: demand-surge, content-quality and assistant analytics as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or a SparkSession and paths for
jobs that read or write tables). Nothing collects a table to the driver.
"""

__version__ = "0.1.0"
