"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents (or chats); ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
