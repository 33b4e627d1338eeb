"""Where the feeds come from: bronze tables, delivered CSV files, the landing log."""
