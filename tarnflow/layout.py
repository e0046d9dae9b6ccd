"""Directory layout of the data lake, relative to its root."""

RAW_PREFIX = "raw/"
LANDED_CUSTOMERS = "raw/customers.csv"
DETAIL_PREFIX = "processed/customers_processed/"
STATISTICS_PREFIX = "processed/city_statistics/"
UPLOAD_LEDGER = "processed/upload_ledger/"

COMMIT_LOG = "_delta_log/"
STATISTICS_NAME = "city_statistics"
DETAIL_PARTITIONS = ("city", "year_month")
