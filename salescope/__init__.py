"""salescope: sales analytics on Spark: models, data tests, analyses, reports, chart data and streams."""
