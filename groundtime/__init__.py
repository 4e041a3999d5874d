"""Build flight master data on Spark and measure fleet ground time for each airline."""
