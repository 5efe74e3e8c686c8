"""Batch jobs, grouped by subject area.

Every job takes `(spark, data_dir)`, reads the registry tables in that directory and returns a
DataFrame. Jobs that also write files take an `out_dir`; if it is omitted, they write to a new
subdirectory of the shared checkpoint directory. Other parameters are optional keyword arguments.

`sql/` contains a plain SQL reference query for each job. The tests compare the jobs against these.
"""
