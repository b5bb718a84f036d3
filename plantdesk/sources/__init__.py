"""Data sources: Parquet tables, message topics, databases and synthetic tickets."""
