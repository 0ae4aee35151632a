"""Writers: the batch-partitioned target table, side tables and JDBC."""
