"""Readers: archived topics (batch or stream), saved consumer positions, the
search-index write log and relational sources over JDBC."""
