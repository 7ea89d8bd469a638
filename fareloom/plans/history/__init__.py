"""SCD Type 2 history jobs."""
