"""Readers and writers: landed tables, topic logs, the warehouse and HTTP feeds."""
