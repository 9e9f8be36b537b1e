"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; ``queries`` holds the jobs that apply each of them to
a folder of tables.
"""
