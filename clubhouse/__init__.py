"""Analytics and data-maintenance jobs for a sports club's booking data, on Spark.

Reports, bulk table changes that honour the club's keys and delete rules, data-quality
checks, streaming ingestion and a seed-data generator, all written as DataFrame plans.
"""
