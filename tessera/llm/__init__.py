"""Preparation of text corpora for training language models.

Each operator takes a DataFrame and names of its columns and returns one row per
input row: the id columns and its findings.  Nothing else in tessera uses this
package.  ``jobs`` applies the operators to whole tables of a folder.
"""
