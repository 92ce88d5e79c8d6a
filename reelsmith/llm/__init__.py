"""Operators that prepare text corpora for training language models.

``near_duplicates``    clusters near-duplicates with a chosen-path similarity join
``repeated_spans``     removes repeated spans, found by compacting a De Bruijn graph
``url_filter``         filters URLs using host rules and a blocklist with a Bloom prefilter
``chat``               flattens conversations of typed parts into training text with a loss mask
``quality``            scores documents by compression with dictionaries of high- and low-quality text
``pieces``             samples and decodes SentencePiece segmentations
``main_text``          extracts the main content of a web page with a tree-structured model
``language``           identifies word and document languages with a conditional random field
``neighbours``         finds nearest neighbours, pruning candidates by partial distance
``decontamination``    finds benchmark passages within a maximum edit distance

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
