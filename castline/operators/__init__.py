"""Reusable DataFrame transformations. None requires a group to fit in a single task.

Column names must be plain SQL identifiers. Names with a leading underscore are used for intermediate columns.
"""
