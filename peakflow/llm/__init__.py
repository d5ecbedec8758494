"""Operators that turn a raw document table into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a folder.
"""
