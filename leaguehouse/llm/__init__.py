"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames or columns and reads no files of its
own, apart from tokenizer models whose path is an argument. ``queries`` holds one
ready-to-run function of (session, tables folder) per operator.
"""
