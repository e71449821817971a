"""Text operators for preparing language-model training corpora.

Every operator takes and returns DataFrames of documents (``doc_id``,
``text``); ``jobs`` holds the named jobs over a folder of tables.  Nothing
outside this subpackage imports it.
"""
