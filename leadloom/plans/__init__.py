"""The jobs of the lead pipeline, each a composition of DataFrame operators.

Every module exposes two layers: DataFrame-to-DataFrame functions that hold
the logic, and ``name(spark, data_dir)`` functions that read the landed
tables from ``data_dir`` and run one job end to end.
"""
