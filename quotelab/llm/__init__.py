"""Text operators for preparing language-model training data.

Each module holds one operator over a table of documents; `queries` applies
them to a folder of Parquet tables. Every operator reads whole tables and
whole texts, selects the columns it needs (extra columns never clash with its
own) and returns one defined result for null and empty texts.
"""
