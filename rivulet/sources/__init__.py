"""Readers: parquet tables, topic feeds, text files and directories, sockets and Kafka."""
