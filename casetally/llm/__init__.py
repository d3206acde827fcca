"""Preparing text for training language models: filtering, deduplicating, scanning, tokenising.

Every operator takes a DataFrame with a `text` column, and most also need a `doc_id`. The jobs
that run them on a directory of tables are in `casetally.llm.jobs`.
"""
