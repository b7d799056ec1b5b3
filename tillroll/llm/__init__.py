"""Training-data operations on text corpora.

Each module holds one operator with its own interface on DataFrames;
``queries`` applies them to the tables of a folder.  Nothing else in the
package imports this subpackage.
"""
