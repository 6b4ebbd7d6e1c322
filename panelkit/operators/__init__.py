"""Reusable DataFrame operators over any entity x time table.

Column names, labels and patterns are arguments, so nothing here is tied to one
dataset.  Every operator is lazy: it returns a DataFrame and leaves the physical
plan to Catalyst.
"""
