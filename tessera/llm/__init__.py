"""Operators that turn raw web text into training data: cleaning, de-duplication, tokenizing,
scoring and export.

``jobs`` binds every operator to the tables of a data folder; the operators themselves take and
return DataFrames.  Nothing outside this package depends on it."""
