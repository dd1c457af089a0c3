"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

The rest of the library does not depend on this package. It is the only one that runs NumPy and
Arrow code on executors, so on a cluster the library must be distributed with ``--py-files``.
"""
