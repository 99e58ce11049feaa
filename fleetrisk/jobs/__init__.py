"""Runnable jobs: each reads a fleet dataset folder and returns its result DataFrame.

Every job is a function ``job(spark, dataset_root, **params)``.  Jobs that write
tables put them in the dataset's output folder (see
:func:`fleetrisk.session.dataset_output`) and return what they wrote, read back.
"""
