"""Preparing a text corpus for language-model training, as Spark jobs over ``documents``.

Every job is a function of DataFrames; the ones named after a task (such as
``mixing.mix_documents``) take (spark, tables_dir) and run over the whole
table.  ``corpus_pipeline.py`` at the repository top chains them.
"""
