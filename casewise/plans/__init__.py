"""End-to-end jobs. Functions taking ``(spark, tables_dir)`` read a folder holding one Parquet
table per module (``births``, ``birth_extras``, ``respondents``, ``violence_items``,
``holdout_scores``, ``score_requests``) and return a DataFrame."""
