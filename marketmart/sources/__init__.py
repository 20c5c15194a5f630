"""Sources and sinks for raw exports, stored tables and scratch space on any Spark-supported file system."""
