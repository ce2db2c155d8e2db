"""Transformations from the input tables to result tables, grouped by domain.

Operators take DataFrames as provided by `Tables` and return DataFrames. Each domain's `queries`
module binds its operators to a source, and its `sql` folder defines their results.
"""
