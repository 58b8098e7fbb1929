"""Jobs: the named end-to-end queries, each a function of (spark, data_dir)."""
