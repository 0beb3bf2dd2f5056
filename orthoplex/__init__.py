"""Orthology and taxonomy analytics on Spark DataFrames.

From all-against-all similarity hits the library infers ortholog, in-paralog
and co-ortholog pairs with normalized scores; from gene groups and a taxonomy
it reports each group's species composition, last common ancestor and clade
coverage. Every operator is a DataFrame transformation.
"""

__version__ = "0.1.0"
