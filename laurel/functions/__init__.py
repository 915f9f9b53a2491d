"""Column expressions shared by the plans; all native Spark, no Python UDFs."""
