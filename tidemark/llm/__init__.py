"""Preparation of language-model training data on Spark.

Every operator takes and returns DataFrames. Spark reads, partitions and
shuffles; inside a task, whole texts are handled an Arrow batch at a time.
``jobs`` holds one ready-made job per operator over a folder of tables.
"""
