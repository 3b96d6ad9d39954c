"""Rating analytics on Spark: movie, user and rating tables in, typed summaries and text reports out."""
