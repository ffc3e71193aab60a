"""Operators that prepare web-scale text for language-model training.

Every operator takes DataFrames and parameters and returns a DataFrame;
``tableshift.llm.jobs`` applies each one to the tables of an extract folder.
"""
