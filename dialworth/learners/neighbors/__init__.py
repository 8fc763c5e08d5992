"""Nearest-neighbor regression using Euclidean distance over numeric and indicator features.

The search has two steps. In both, every task processes tiles of bounded size.

1. ``runs``: queries and training points are split into sorted runs, using a column order that
   co-locates similar rows, so the top candidates in a query's run include most of its true
   neighbors. Additional sort orders are tried while recall is too low.
2. ``boxes``: for exact results, points are partitioned into cells, and cells are grouped into a
   bounding box hierarchy. Queries traverse it through joins, pruning boxes that cannot contain a
   point closer than the candidates from step 1. Cells are processed in batches.

*Points* are rows of ``id, label, measures, slots``. *Queries* have a squared ``radius`` in place of
the label. *Candidates* are rows of ``query_id, squared, id, label``.
"""
