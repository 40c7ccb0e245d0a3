"""Generic DataFrame operators over keyed logs, independent of stock and order business logic.

A keyed log has key columns, order columns and a nullable value; a null value is a tombstone.
DataFrames have no arrival order, so every operator takes the order columns by name. They must be
non-null and together uniquely identify each record within a key.
"""
