"""Writers: topics, files, JDBC append and upsert, custom writers, search indexes."""
