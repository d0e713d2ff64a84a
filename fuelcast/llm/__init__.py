"""Operators and jobs that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface and the job that
applies it to the corpus tables (``documents``, ``pages``, ``benchmark``,
``labels``) of a folder.
"""
