"""Preparing text, chats, vectors and web addresses as training data for language models.

Every operator takes DataFrames and column names and runs as a Spark job over
whole tables; `jobs` binds them to the tables of a data folder.
"""
