"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents (`doc_id`, `text`) or of web pages (`page_id`, `url`,
`html`) and read only the columns they reference, so extra columns do not affect them.
`staylens.llm.queries` applies each operator to the tables in a data directory.
"""
