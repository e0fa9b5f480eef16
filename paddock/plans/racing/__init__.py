"""Racing medallion jobs: bronze, silver and gold."""
