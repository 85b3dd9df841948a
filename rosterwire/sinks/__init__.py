"""Output sinks for Parquet tables and a relational database."""
