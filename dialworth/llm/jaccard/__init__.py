"""An exact Jaccard self-join on word shingles, by dual traversal of signature trees.

``join`` is the job. ``shingles`` makes the sets, ``prefixes`` and ``blocks`` decide which sets have
to be in the same task, and ``signature_tree`` finds the linked pairs there. ``families`` spares the
trees the pairs within very large groups of near copies.
"""
