"""Jobs ``(spark, tables_folder) -> DataFrame``, one per query, and their results stated in SQL."""
