"""Output stores: Parquet directories, relational databases and Cassandra."""
