"""End-to-end jobs. Each public job is a function ``(spark, tables_dir)`` that
reads the dataset's tables and returns a DataFrame; jobs that persist tables
write them under the session's shared checkpoint folder."""
