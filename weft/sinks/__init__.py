"""Writers. Each takes a DataFrame and a target path and leaves file layout,
commit and retry to Spark's file writers."""
