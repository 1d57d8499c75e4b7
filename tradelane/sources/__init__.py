"""Readers and writers: the feed, the master table, views, JDBC tables and files."""
