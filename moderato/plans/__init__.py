"""Composed jobs, one module per area (ingest, lake, links, moderation, text, training).

Each module has the composed DataFrame jobs of its area (for example
``ingest.load_comments``, ``lake.export_lake``, ``training.train_and_evaluate_model``)
and jobs that take ``(spark, tables_dir)``, read the tables they need from
``tables_dir`` (``<dir>/<name>.parquet``) and return a DataFrame, so each job
can be run, scheduled (``python -m moderato``) or tested the same way.
"""
