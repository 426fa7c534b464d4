"""Predefined queries over a data directory that stores tables as `<name>.parquet`.

Every plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write also take
an `output` location, which defaults to a new path in the shared directory. No plan modifies
`data_dir`: those that register or promote models use a copy of the registry, `<output>/registry`.

Each module has a companion `<module>_sql` with equivalent DuckDB queries for the plans that can be
expressed in SQL. The tests compare the two.
"""
