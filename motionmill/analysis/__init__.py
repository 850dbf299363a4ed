"""Data quality audits of raw recordings, and standard activity metrics over their epochs.

Functions that take ``epochs`` accept any clock-aligned epoch table, filtered or not, such as the
output of ``preprocess`` or ``compute_svm_epochs``. They read the bin size from the table and ignore
empty epochs.
"""
