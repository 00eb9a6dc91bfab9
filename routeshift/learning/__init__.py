"""Jobs that train models on the feed. Training runs as Spark aggregations; only bounded-size models are collected."""
