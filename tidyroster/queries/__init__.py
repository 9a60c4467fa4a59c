"""Predefined queries over an export folder.

Every public function here takes ``(spark, folder)`` and returns one DataFrame. Other parameters
have defaults; see ``defaults``. Queries that publish tables write to a ``TableStore`` at
``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
