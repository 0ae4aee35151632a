"""Operators that turn raw text tables into training data: language identification, exact
and near deduplication, quality and secret scans, tokenization, packing, archives and
sharding.

Each module holds one operator as functions from DataFrame to DataFrame; ``jobs`` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
