"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a delivery folder.  Nothing else in the library imports
this package.
"""
