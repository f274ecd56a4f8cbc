"""Named analyses. Every function here takes ``(spark, base_dir)`` - the folder holding the tables -
and returns a DataFrame; the job functions also write their outputs."""
