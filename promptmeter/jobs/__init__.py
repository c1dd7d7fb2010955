"""One entry point per query, taking ``(spark, root)`` where ``root`` holds the
Parquet tables; plus reference SQL stating what several of them return."""
