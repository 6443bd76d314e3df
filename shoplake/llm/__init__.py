"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the functions in
:mod:`shoplake.llm.queries` apply them to whole tables of a folder.
"""
